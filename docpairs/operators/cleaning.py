"""Text cleaning: body, tokens, stop words, punctuation, lemmas, clean text.

The order is part of the meaning: concatenate title and text, lower-case and
tokenize, drop stop words, drop punctuation pieces, replace inflected forms by
their lemma, join with spaces. Duplicates and token order survive every step.

Word lists are tables (``stop_words(word)``, ``lemma_forms(form, lemma)``).
Lists of up to ``LEXICON_BROADCAST_ROWS`` go to every task, which edits the token
arrays where they are: no token becomes a row, and nothing is shuffled or sorted.
Longer lists are joined with exploded ``(doc, position, token)`` rows, which are
then regrouped per document in their original order.

Token-for-token agreement with other tokenizers (for example NLTK's Treebank
tokenizer and WordNet lemmatizer) is not a goal; the rules are those of
``docpairs.functions.text.tokenize``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docpairs.functions import text as T

LEXICON_BROADCAST_ROWS = 2_000_000


def compact_document(current: DataFrame) -> DataFrame:
    """``doc_id, body``: title, one space, text (null parts as '')."""
    return current.select("doc_id", T.compact(F.col("title"), F.col("text")).alias("body"))


def tokenize(bodies: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``keys, tokens``: lower-cased word and punctuation tokens of ``body``."""
    return bodies.select(*keys, T.tokenize(F.col("body")).alias("tokens"))


def remove_punctuation(tokens: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Drop tokens that are a contiguous piece of the ASCII punctuation string."""
    kept = F.filter(F.col("tokens"), lambda tok: ~T.is_punctuation_piece(tok))
    return tokens.select(*keys, kept.alias("tokens"))


def _word_editor(dropped: pa.Array, forms: pa.Array, lemmas: pa.Array) -> Callable[[pa.Array], pa.Array]:
    """A function of token arrays that leaves out ``dropped`` tokens and puts lemmas in the place of their forms."""

    def edit(tokens: pa.Array) -> pa.Array:
        coded = tokens.flatten().dictionary_encode()  # every distinct token is looked up once
        words = coded.dictionary.cast(pa.string())
        edited = pc.coalesce(lemmas.take(pc.index_in(words, forms)), words)
        edited = pc.if_else(pc.is_in(words, dropped), pa.scalar(None, pa.string()), edited).take(coded.indices)
        ends = np.cumsum(np.append(0, pc.fill_null(pc.list_value_length(tokens), 0).to_numpy(zero_copy_only=False)))
        kept = np.cumsum(np.append(0, edited.is_valid().to_numpy(zero_copy_only=False)))
        return pa.ListArray.from_arrays(pa.array(kept[ends], pa.int32()), edited.drop_null())

    return edit


def _column(table: pa.Table, name: str) -> pa.Array:
    return pa.array(table[name].to_pylist(), pa.string())


def edit_tokens(
    tokens: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    stop_words: DataFrame | None = None,
    drop_punctuation: bool = False,
    lemma_forms: DataFrame | None = None,
) -> DataFrame:
    """Apply stop-word removal, punctuation removal and lemmatisation in one pass.

    Stop words and punctuation are tested on the token as produced by the
    tokenizer, and lemmas replace the surviving tokens, which is the same as
    running the three steps one after the other. Every input row keeps a row,
    with an empty array when nothing is left.
    """
    stops = None if stop_words is None else stop_words.select("word").distinct()
    lemmas = None if lemma_forms is None else lemma_forms.select("form", "lemma")
    if any(words is not None and words.count() > LEXICON_BROADCAST_ROWS for words in (stops, lemmas)):
        return _edit_by_join(tokens, keys, stops, drop_punctuation, lemmas)
    dropped = [] if stops is None else _column(stops.toArrow(), "word").to_pylist()
    if drop_punctuation:
        dropped += T.PUNCTUATION_PIECES
    pairs = pa.table({"form": [], "lemma": []}) if lemmas is None else lemmas.toArrow()
    editor = _word_editor(pa.array(dropped, pa.string()), _column(pairs, "form"), _column(pairs, "lemma"))
    return tokens.select(*keys, F.arrow_udf(editor, "array<string>")("tokens").alias("tokens"))


def _edit_by_join(
    tokens: DataFrame, keys: Sequence[str], stops: DataFrame | None, drop_punctuation: bool, lemmas: DataFrame | None
) -> DataFrame:
    """``edit_tokens`` for word lists of any length."""
    rows = tokens.select(*keys, F.posexplode_outer("tokens").alias("_pos", "_tok"))
    keep = F.col("_tok").isNotNull()
    if stops is not None:
        rows = rows.join(stops.toDF("_stop"), F.col("_tok") == F.col("_stop"), "left")
        keep = keep & F.col("_stop").isNull()
    if drop_punctuation:
        keep = keep & ~T.is_punctuation_piece(F.col("_tok"))
    value = F.col("_tok")
    if lemmas is not None:
        rows = rows.join(lemmas.toDF("_form", "_lemma"), F.col("_tok") == F.col("_form"), "left")
        value = F.coalesce(F.col("_lemma"), F.col("_tok"))
    entry = F.when(keep, F.struct(F.col("_pos").alias("p"), value.alias("t")))
    return rows.groupBy(*keys).agg(
        F.transform(F.array_sort(F.collect_list(entry)), lambda e: e["t"]).alias("tokens")
    )


def remove_stopwords(
    tokens: DataFrame, stop_words: DataFrame, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Drop tokens exactly equal to a stop word; order and repeats of the rest stay."""
    return edit_tokens(tokens, keys, stop_words=stop_words)


def lemmatize(tokens: DataFrame, lemma_forms: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Replace each token equal to a ``form`` by its ``lemma``; others unchanged."""
    return edit_tokens(tokens, keys, lemma_forms=lemma_forms)


def clean_documents(
    current: DataFrame,
    stop_words: DataFrame,
    lemma_forms: DataFrame,
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """``keys, tokens, clean_text`` for every input document.

    ``current`` needs ``title`` and ``text``; every document keeps a row, with
    an empty token list and empty text when nothing survives.
    """
    bodies = current.select(*keys, T.compact(F.col("title"), F.col("text")).alias("body"))
    edited = edit_tokens(
        tokenize(bodies, keys),
        keys,
        stop_words=stop_words,
        drop_punctuation=True,
        lemma_forms=lemma_forms,
    )
    return edited.select(*keys, "tokens", F.array_join("tokens", " ").alias("clean_text"))
