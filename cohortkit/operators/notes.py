"""Linking people to clinical notes and searching note text.

People link to notes through their record number: ``person_source_value``
equals ``note_metadata.patientepicid`` exactly (letter case and spaces
matter, NULL links nothing), and metadata links to text on
``deid_note_key``. Linked extracts keep bag semantics: every combination of
matching rows is a row.

Extracts that carry text (``link_notes``, ``cohort_notes``) store their
linked metadata rows once and count them. Up to ``TEXT_JOIN_BROADCAST_ROWS``
rows are broadcast into the note text scan, so text is read in place and
never shuffled; beyond that both sides shuffle on ``deid_note_key``. People
who share a record number are attached after that.

Searches never build all person-note pairs. Keyword tests run at the text
scan, so only the keys of matching notes are shuffled; the matching record
numbers are then reduced to distinct values and people are kept with a
semi join. A record number shared by many people (a placeholder) therefore
costs one row per person, not one per (person, note) pair.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.columns import contains_any, count_occurrences
from cohortkit.operators.joins import materialize

# Linked metadata rows (about 100 bytes each) broadcast to the text scan at most.
TEXT_JOIN_BROADCAST_ROWS = 1_000_000
# Hashes of note keys (8 bytes each) broadcast to the text scan at most.
KEY_HASH_BROADCAST_ROWS = 8_000_000


def cut_to_keys(texts: DataFrame, keys: DataFrame,
                max_hashes: int = KEY_HASH_BROADCAST_ROWS) -> DataFrame:
    """``texts`` without most rows whose deid_note_key is not among ``keys``.

    Only hashes of the distinct keys are broadcast, after a check of their
    number. A hash that two keys share lets a row too many through, so callers
    still join on the key itself. Above the bound all rows pass.
    """
    hashes = materialize(keys.select(F.xxhash64("deid_note_key").alias("_hash")).distinct())
    if hashes.count() > max_hashes:
        return texts
    return texts.join(F.broadcast(hashes), F.xxhash64("deid_note_key") == F.col("_hash"), "left_semi")


def with_record_number(cohort: DataFrame, person: DataFrame) -> DataFrame:
    """Cohort rows with the person's record number (people missing from person drop out)."""
    return cohort.join(person.select("person_id", "person_source_value"), "person_id")


def _metadata(metadata: DataFrame) -> DataFrame:
    return metadata.select("deid_note_key", "patientepicid", "deid_service_date", "note_type")


def attach_text(linked: DataFrame, text: DataFrame, text_once: bool = False,
                max_broadcast_rows: int = TEXT_JOIN_BROADCAST_ROWS) -> DataFrame:
    """``linked`` rows joined to their note text rows on ``deid_note_key``.

    ``linked`` is stored once and counted. When it is within
    ``max_broadcast_rows`` it is broadcast, so the (much larger) text table
    streams through the join where it is stored; otherwise the text is first
    cut to the linked keys at its scan, and only what is left shuffles. With ``text_once`` copies of a note's text row count
    once: the text is first cut to the linked keys (at the scan, when
    broadcast) and reduced per key with map-side partial aggregation.
    """
    key = "deid_note_key"
    stored = materialize(linked)
    small = stored.count() <= max_broadcast_rows
    texts = text.select(key, "note_text")
    if not small:
        texts = cut_to_keys(texts, stored)
    if text_once:
        if small:
            texts = texts.join(F.broadcast(stored.select(key)), key, "left_semi")
        texts = texts.groupBy(key).agg(F.min("note_text").alias("note_text"))
    return (F.broadcast(stored) if small else stored).join(texts, key)


def notes_with_people(people: DataFrame, metadata: DataFrame, text: DataFrame, text_once: bool = False,
                      max_broadcast_rows: int = TEXT_JOIN_BROADCAST_ROWS) -> DataFrame:
    """Every combination of ``people`` with their notes and the notes' text rows.

    ``people`` has person_id and person_source_value. If it has cohort_start_date
    and cohort_end_date too, only notes dated within that period are kept.

    n people who share a record number give n rows for each of its notes. These
    rows are made last, where the text already is: only notes are stored and
    shuffled, never pairs, and the work is spread over all notes.
    """
    number = "person_source_value"
    own = [c for c in people.columns if c != number]
    dated = F.expr("deid_service_date between cohort_start_date and cohort_end_date"
                   if "cohort_start_date" in own else "true")
    people = materialize(people.where(F.col(number).isNotNull()))
    # The person's own values where a number has one person, else the widest period.
    records = people.groupBy(number).agg(
        F.count(F.lit(1)).alias("_people"),
        *[(F.max if c == "cohort_end_date" else F.min)(c).alias(c) for c in own])
    notes = _metadata(metadata).withColumnRenamed("patientepicid", number).join(records, number).where(dated)
    texts = attach_text(notes, text, text_once, max_broadcast_rows)
    shared = materialize(people.join(records.where("_people > 1").select(number), number, "left_semi")
                         .select(F.col(number).alias("_number"), F.struct(*own).alias("_sharer")))
    match = F.col(number) == F.col("_number")
    if shared.count() <= max_broadcast_rows:
        shared = F.broadcast(shared)
    else:  # The notes of a number are dealt over 16 tasks, each with all its people.
        texts = texts.withColumn("_deal", F.expr("pmod(xxhash64(deid_note_key), 16)"))
        shared = shared.withColumn("_dealt", F.expr("explode(sequence(0L, 15L))"))
        match &= F.col("_deal") == F.col("_dealt")
    rows = texts.join(shared, match, "left")
    return rows.withColumns({c: F.when(F.col("_people") > 1, F.col(f"_sharer.{c}")).otherwise(F.col(c))
                             for c in own}).where(dated)


def _cohort_people(cohort: DataFrame, person: DataFrame) -> DataFrame:
    """Cohort rows with their period and record number."""
    return with_record_number(
        cohort.select("person_id", F.col("start_date").alias("cohort_start_date"),
                      F.col("end_date").alias("cohort_end_date")), person)


def link_notes(cohort: DataFrame, person: DataFrame, metadata: DataFrame,
               text: DataFrame) -> DataFrame:
    """All notes and note text of the cohort's people, at any date."""
    people = with_record_number(cohort.select("person_id"), person)
    return notes_with_people(people, metadata, text).select(
        "person_id", "person_source_value", "deid_note_key", "deid_service_date", "note_type", "note_text")


def notes_in_period(cohort: DataFrame, person: DataFrame, metadata: DataFrame) -> DataFrame:
    """Note metadata of cohort rows dated within the row's period (both ends included).

    Columns: person_id, person_source_value, cohort_start_date,
    cohort_end_date, deid_note_key, deid_service_date, note_type. Text is
    not read.
    """
    rows = _cohort_people(cohort, person)
    meta = _metadata(metadata).where(F.col("deid_service_date").isNotNull())
    linked = rows.join(meta, rows["person_source_value"] == meta["patientepicid"])
    return (linked
            .where((F.col("cohort_start_date") <= F.col("deid_service_date"))
                   & (F.col("deid_service_date") <= F.col("cohort_end_date")))
            .select("person_id", "person_source_value", "cohort_start_date", "cohort_end_date",
                    "deid_note_key", "deid_service_date", "note_type"))


def cohort_notes(cohort: DataFrame, person: DataFrame, metadata: DataFrame,
                 text: DataFrame, text_once: bool = False) -> DataFrame:
    """Notes written within each cohort period, with their text.

    With ``text_once`` copies of a note's text row count once.
    """
    with_text = notes_with_people(_cohort_people(cohort, person), metadata, text, text_once)
    return with_text.select("person_id", "person_source_value", "cohort_start_date",
                            "cohort_end_date", "deid_note_key", "note_type",
                            "deid_service_date", "note_text")


def match_keywords(text: DataFrame, keywords: Sequence[str], case_sensitive: bool = False,
                   column: str = "note_text") -> DataFrame:
    """Rows whose text contains any keyword as a substring, repeats kept."""
    return text.where(contains_any(F.col(column), keywords, case_sensitive))


def matching_note_keys(text: DataFrame, keywords: Sequence[str],
                       case_sensitive: bool = False) -> DataFrame:
    """Distinct keys of notes with a text row that mentions a keyword."""
    return match_keywords(text, keywords, case_sensitive).select("deid_note_key").distinct()


def mentioned_people(people: DataFrame, person: DataFrame, metadata: DataFrame,
                     text: DataFrame, keywords: Sequence[str],
                     case_sensitive: bool = False, max_people: int | None = None) -> DataFrame:
    """Distinct person_id of ``people`` with any linked note mentioning a keyword.

    ``max_people`` is a bound the caller guarantees on the rows of
    ``people`` (a sample of n). With it, the people and their record
    numbers are broadcast into the person and metadata scans, and the notes
    found are stored; their keys then cut the text at its scan, so only those
    notes are searched and neither big table is shuffled. Without it, the matching note keys are
    broadcast into the metadata scan when few (shuffled otherwise), matching
    record numbers are reduced to distinct values, and people are kept with
    a semi join.
    """
    if max_people is not None and max_people <= TEXT_JOIN_BROADCAST_ROWS:
        chosen = F.broadcast(people.select("person_id"))
        records = (person.select("person_id", "person_source_value")
                   .join(chosen, "person_id", "left_semi"))
        notes = materialize(metadata.select("deid_note_key", "patientepicid")
                            .join(F.broadcast(records),
                                  F.col("patientepicid") == F.col("person_source_value"))
                            .select("person_id", "deid_note_key"))
        keys = matching_note_keys(cut_to_keys(text, notes), keywords, case_sensitive)
        return (notes.join(keys, "deid_note_key", "left_semi")
                .select("person_id").distinct())
    keys = matching_note_keys(text, keywords, case_sensitive)
    # Matching notes are usually few: stored, counted, and broadcast into the
    # metadata scan when within the bound, so the metadata is not shuffled.
    stored = materialize(keys)
    if stored.count() <= TEXT_JOIN_BROADCAST_ROWS:
        stored = F.broadcast(stored)
    records = (metadata.select("deid_note_key", "patientepicid")
               .join(stored, "deid_note_key", "left_semi")
               .select(F.col("patientepicid").alias("person_source_value"))
               .distinct())
    linked = with_record_number(people.select("person_id").distinct(), person)
    return (linked.join(records, "person_source_value", "left_semi")
            .select("person_id").distinct())


def people_with_notes(people: DataFrame, person: DataFrame, metadata: DataFrame,
                      text: DataFrame) -> DataFrame:
    """Distinct person_id of ``people`` with a linked note that has a text row."""
    linked = materialize(with_record_number(people.select("person_id").distinct(), person))
    # The people's own notes first: only their keys meet the keys of the text table.
    notes = materialize(metadata.select("deid_note_key", F.col("patientepicid").alias("person_source_value"))
                        .join(linked.select("person_source_value"), "person_source_value", "left_semi"))
    records = (notes.join(cut_to_keys(text.select("deid_note_key"), notes), "deid_note_key", "left_semi")
               .select("person_source_value").distinct())
    return (linked.join(records, "person_source_value", "left_semi")
            .select("person_id").distinct())


def keyword_hits(text: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """(deid_note_key, keyword, occurrences) for each keyword a note contains.

    Letter case is ignored; occurrences are non-overlapping, counted from
    the left. Counting happens on each text row before the shuffle, so only
    small (key, keyword, count) rows move; repeated rows of a note count once.
    """
    words = [w.lower() for w in keywords]
    lowered = F.lower(F.col("note_text"))
    candidates = match_keywords(text, words)
    per_word = candidates.select(
        "deid_note_key", F.explode(F.array(*[F.lit(w) for w in words])).alias("keyword"),
        lowered.alias("_text"))
    counted = per_word.select("deid_note_key", "keyword",
                              count_occurrences(F.col("_text"), F.col("keyword"))
                              .alias("occurrences"))
    return (counted.where(F.col("occurrences") > 0)
            .groupBy("deid_note_key", "keyword")
            .agg(F.max("occurrences").alias("occurrences")))


def note_mentions_in_period(cohort: DataFrame, person: DataFrame, metadata: DataFrame,
                            text: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """(person_id, deid_note_key, first_service_date) for in-period notes that mention a keyword."""
    keys = matching_note_keys(text, keywords)
    dated = notes_in_period(cohort, person, metadata).join(keys, "deid_note_key", "left_semi")
    return (dated.groupBy("person_id", "deid_note_key")
            .agg(F.min("deid_service_date").alias("first_service_date")))


def first_mention_dates(people: DataFrame, person: DataFrame, metadata: DataFrame,
                        text: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """(person_id, first_mention_date): earliest dated linked note naming a keyword.

    The earliest date is taken per record number before people are attached,
    so a record number shared by many people adds one row per person.
    """
    keys = matching_note_keys(text, keywords)
    per_record = (metadata.where(F.col("deid_service_date").isNotNull())
                  .select("deid_note_key", "patientepicid", "deid_service_date")
                  .join(keys, "deid_note_key", "left_semi")
                  .groupBy(F.col("patientepicid").alias("person_source_value"))
                  .agg(F.min("deid_service_date").alias("first_mention_date")))
    linked = with_record_number(people.select("person_id").distinct(), person)
    return (linked.join(per_record, "person_source_value")
            .groupBy("person_id").agg(F.min("first_mention_date").alias("first_mention_date")))


def normalized_note_type(column: str = "note_type") -> F.Column:
    """Note type trimmed and lower-cased; 'unknown' when missing or blank."""
    cleaned = F.lower(F.trim(F.col(column)))
    return F.when(cleaned.isNull() | (cleaned == ""), F.lit("unknown")).otherwise(cleaned)


def note_type_mentions(people: DataFrame, person: DataFrame, metadata: DataFrame,
                       text: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Per normalized note type: linked notes, mentioning notes and mentioned people.

    Notes count when they have a text row and link to one of ``people``
    through the record number (any date). A note delivered under several
    types counts under each. People are attached per (type, record number),
    never per note, so a shared record number adds one row per person.
    """
    records = materialize(with_record_number(people.select("person_id").distinct(), person))
    # One pass over the text: every key with a text row, flagged when a row mentions a keyword.
    flagged = (text.groupBy("deid_note_key")
               .agg(F.max(contains_any(F.col("note_text"), keywords)).alias("_mentions")))
    typed = materialize(
        metadata.select("deid_note_key",
                        F.col("patientepicid").alias("person_source_value"),
                        normalized_note_type().alias("note_type"))
        .join(records.select("person_source_value").distinct(), "person_source_value",
              "left_semi")
        .join(flagged, "deid_note_key"))
    notes = typed.groupBy("note_type").agg(
        F.count_distinct("deid_note_key").alias("notes"),
        F.count_distinct(F.when(F.col("_mentions"), F.col("deid_note_key")))
        .alias("mentioning_notes"))
    mention_records = (typed.where(F.col("_mentions"))
                       .select("note_type", "person_source_value").distinct())
    persons = (mention_records.join(records, "person_source_value")
               .groupBy("note_type").agg(F.count_distinct("person_id").alias("persons")))
    return (notes.join(persons, "note_type", "left")
            .select("note_type", "notes", "mentioning_notes",
                    F.coalesce(F.col("persons"), F.lit(0)).alias("persons")))
