"""What notes say about drugs: the names they hold and the words before a mention."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.columns import contains_any
from cohortkit.operators.joins import bounded_broadcast, materialize

# Words that, before a mention in its sentence, say that the drug is not taken or only talked about.
NEGATED = ("no", "not", "non", "never", "without", "denies", "denied", "declined")
SPECULATIVE = ("discussed", "consider", "considering", "may", "might", "if")

SENTENCE_END = r"[.!?\r\n]"
WORD_CHARACTER = r"[\p{L}\p{Nd}]"
BETWEEN_WORDS = r"[^\p{L}\p{Nd}]+"


def _literal(text: Column) -> Column:
    """A regular expression that matches exactly ``text``."""
    return F.regexp_replace(text, r"([^\p{L}\p{N}])", r"\\$1")


def named_concepts(text: DataFrame, concepts: DataFrame) -> DataFrame:
    """(deid_note_key, concept_id) for each concept whose name a note holds as whole words.

    ``concepts`` has concept_id and concept_name. Letter case and white space
    around a name don't matter; concepts that share a name are all found. Names
    without a letter or digit are never found.

    A name stands in a text only if its longest word does, so the words of each
    text are looked up among those, in one pass whatever the number of names.
    Only names of several words are then compared with the text itself.
    """
    name = F.lower(F.regexp_replace("concept_name", r"^\s+|\s+$", ""))
    words = F.filter(F.split(name, BETWEEN_WORDS), lambda word: word != "")
    longest = F.array_max(F.transform(words, lambda word: F.struct(F.length(word), word.alias("word"))))["word"]
    names = bounded_broadcast(materialize(
        concepts.select("concept_id", longest.alias("_word"),
                        F.when(name != longest, F.concat(F.lit(f"(?<!{WORD_CHARACTER})"), _literal(name),
                                                         F.lit(f"(?!{WORD_CHARACTER})"))).alias("_pattern"))
        .where("_word is not null").distinct()))
    lowered = text.select("deid_note_key", F.lower("note_text").alias("_text"))
    return (lowered.withColumn("_word", F.explode(F.array_distinct(F.split("_text", BETWEEN_WORDS))))
            .join(names, "_word")
            .where(F.col("_pattern").isNull() | F.regexp("_text", F.col("_pattern")))
            .select("deid_note_key", "concept_id").distinct())


def mention_contexts(text: DataFrame, keywords: Sequence[str], negated: Sequence[str] = NEGATED,
                     speculative: Sequence[str] = SPECULATIVE) -> DataFrame:
    """(deid_note_key, affirmed, speculative, negated): a note's mentions by the words before them.

    Every occurrence of a keyword counts, in any letter case and inside words.
    It is negated if one of the ``negated`` words stands before it in its
    sentence, otherwise speculative if one of those words does, otherwise
    affirmed. Notes without a mention are left out; copies of a note count once.
    """
    names = "|".join(rf"\Q{word.lower()}\E" for word in keywords)

    def after(sentence: Column, cues: Sequence[str]) -> Column:
        """The mentions that follow the first cue: all later ones share its context."""
        cue = rf"(?<!\p{{L}})(?:{'|'.join(cues)})(?=\P{{L}}|{names})"
        rest = F.get(F.split(sentence, cue, 2), F.lit(1))
        return F.coalesce(F.regexp_count(rest, F.lit(names)), F.lit(0))

    def add(total: Column, sentence: Column) -> Column:
        every, no, unsure = (F.regexp_count(sentence, F.lit(names)), after(sentence, negated),
                             after(sentence, [*negated, *speculative]))
        return F.struct((total["affirmed"] + every - unsure).alias("affirmed"),
                        (total["speculative"] + unsure - no).alias("speculative"),
                        (total["negated"] + no).alias("negated"))

    sentences = F.filter(F.split(F.lower("note_text"), SENTENCE_END), lambda s: contains_any(s, keywords))
    none = F.struct(*[F.lit(0).alias(c) for c in ("affirmed", "speculative", "negated")])
    return (text.where(contains_any(F.col("note_text"), keywords))
            .select("deid_note_key", F.aggregate(sentences, none, add).alias("found"))
            .groupBy("deid_note_key").agg(F.max("found").alias("found")).select("deid_note_key", "found.*"))
