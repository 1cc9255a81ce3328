"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface over any DataFrame;
``jobs`` applies them to the tables of a data folder. Nothing outside this
package imports it.
"""
