"""How far the word use of a language's sources lies apart, and which words set a source apart.

Every source of a language is compared with every other over all of the language's terms. The
work is cut into the cells of a cube: a task owns one block of sources, another block of sources
and a block of terms, gets just these slices of the counts, and adds up the divergences between
the two blocks' sources over its terms. Adding the cells up along the terms gives the result.
All numbers are whole, so the cut changes nothing.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from tagpulse.llm.storage import Workspace
from tagpulse.llm.words import by_size

SCALE = 1_000_000_000  # shares are whole numbers of this many parts
LEAST_DOCUMENTS = 3
SOURCE_BLOCK, TERM_BLOCK = 64, 8192
MOST_COUNTERS = 500_000  # counters a task holds before it passes them on
# Letters and everything beyond ASCII belong to terms; A-Z count as a-z.
_LETTERS = bytes(b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a text in UTF-8, in order."""
    return text.translate(_LETTERS).split(b" ")


def _term_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Uses of each term, and documents with it, per language and source; partial sums."""
    uses: dict[tuple[str, str], Counter] = {}
    documents: dict[tuple[str, str], Counter] = {}

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), counts in uses.items():
            counts.pop(b"", None)
            within = documents[lang, source]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(counts), pa.string()), pa.array([source] * len(counts), pa.string()),
                 pa.array(list(counts), pa.binary()).cast(pa.string()), pa.array(counts.values(), pa.int64()),
                 pa.array([within[t] for t in counts], pa.int64())], names=["lang", "source", "term", "uses", "documents"])

    for batch in by_size(batches):
        for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text"))):
            terms = terms_of(text.encode())
            uses.setdefault((lang, source), Counter()).update(terms)
            documents.setdefault((lang, source), Counter()).update(set(terms))
        if sum(map(len, uses.values())) > MOST_COUNTERS:
            yield from counted()
            uses, documents = {}, {}
    yield from counted()


def _share(uses: str, total: str, terms: str) -> str:
    """A term's smoothed share of all uses, in exact arithmetic (at least 1)."""
    exact = lambda x: f"cast({x} as decimal(20, 0))"
    return f"1 + ({SCALE}BD * {exact(f'{uses} + 1')}) div {exact(f'greatest({total} + {terms}, 1)')}"


def _cell(key: tuple, rows: pa.Table) -> pa.Table:
    """Partial divergences of one cell. Rows without a term give each source's share for terms it lacks."""
    blocks, row_block, column_block = rows.column("block").to_numpy(), key[1].as_py(), key[2].as_py()
    heads = pc.is_null(rows.column("term")).to_numpy()
    names = pc.dictionary_encode(rows.column("source")).combine_chunks()
    source, share = names.indices.to_numpy(), rows.column("share").to_numpy()
    absent, block_of = np.zeros(len(names.dictionary), np.int64), np.zeros(len(names.dictionary), np.int64)
    absent[source[heads]], block_of[source[heads]] = share[heads], blocks[heads]
    terms = pc.dictionary_encode(rows.column("term").filter(pa.array(~heads))).combine_chunks()
    shares = np.repeat(absent[:, None], len(terms.dictionary), axis=1)
    shares[source[~heads], terms.indices.to_numpy()] = share[~heads]
    # Terms that no source of the cell has all differ alike.
    unseen = rows.column("terms")[int(np.flatnonzero(heads)[0])].as_py() - len(terms.dictionary)
    parts = []
    for k in np.flatnonzero(np.isin(block_of, (row_block, column_block))):
        others = block_of == (column_block if block_of[k] == row_block else row_block)
        others[k] = False
        others = np.flatnonzero(others)
        sums = ((shares[k] - shares[others]) ** 2 // shares[others]).sum(axis=1)
        sums += unseen * ((absent[k] - absent[others]) ** 2 // absent[others])
        parts.append((np.full(len(others), k), others, sums))
    a, b, value = (np.concatenate(c) for c in zip(*parts))
    return pa.table({"lang": pa.repeat(key[0], len(a)), "source": names.dictionary.take(pa.array(a)),
                     "item": names.dictionary.take(pa.array(b)), "value": pa.array(value)})


def _pairs(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value): the divergence of every source from every other of its language."""
    block = lambda name, total, size: F.pmod(F.xxhash64(name), F.greatest(F.lit(1), F.ceil(F.col(total) / size)))
    source_block, term_block = block("source", "sources", SOURCE_BLOCK), block("term", "terms_all", TERM_BLOCK)
    groups = groups.withColumn("block", source_block)
    entries = (terms.join(groups, ["lang", "source"])
               .select("lang", "sources", "block", term_block.alias("slice"), "source", "term",
                       F.expr(_share("uses", "total", "terms_all")).alias("share"), F.lit(0).cast("long").alias("terms")))
    slices = terms.where("first").join(groups.select("lang", "terms_all").distinct(), "lang").groupBy(
        "lang", term_block.alias("slice")).agg(F.count(F.lit(1)).alias("terms"))
    heads = (groups.withColumn("slice", F.explode(F.expr(f"sequence(0L, greatest(1L, ceil(terms_all / {TERM_BLOCK})) - 1L)")))
             .join(slices, ["lang", "slice"], "left")
             .select("lang", "sources", "block", "slice", "source", F.lit(None).cast("string").alias("term"),
                     F.expr(_share("0L", "total", "terms_all")).alias("share"), F.coalesce("terms", F.lit(0)).alias("terms")))
    other = F.explode(F.expr(f"sequence(0L, greatest(1L, ceil(sources / {SOURCE_BLOCK})) - 1L)"))
    cells = (entries.union(heads).withColumn("other", other)
             .withColumns({"row_block": F.least("block", "other"), "column_block": F.greatest("block", "other")}))
    return (cells.groupBy("lang", "row_block", "column_block", "slice")
            .applyInArrow(_cell, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def source_divergence(documents: DataFrame, most_terms: int = 200) -> DataFrame:
    """Compare the word use of all sources of each language. Takes text, lang and source; null counts as ''.

    A language's terms are runs of letters and non-ASCII characters that at least three of its
    documents hold (every row is a document). p is a source's share of a term, smoothed by one use
    a term; q is what it is compared with; terms add (p - q)^2 / q. Returns lang, source, part, item, value, rank:

    - part ``pair``: the divergence from every other source of the language, largest first; all 0
      where the language has no terms.
    - part ``term``: the ``most_terms`` terms that the source uses most above the language's share.

    Ties go to the smaller item. Languages with one source have no pairs; an empty table gives an empty result.
    """
    work = Workspace(documents.sparkSession, "source-audit")
    documents = documents.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    same_term = Window.partitionBy("lang", "term")
    terms = work.keep(
        documents.mapInArrow(_term_rows, "lang string, source string, term string, uses long, documents long")
        .repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("uses").alias("uses"), F.sum("documents").alias("documents"))
        .withColumns({"lang_uses": F.sum("uses").over(same_term), "lang_documents": F.sum("documents").over(same_term),
                      "first": F.row_number().over(same_term.orderBy("source")) == 1})
        .where(f"lang_documents >= {LEAST_DOCUMENTS}").drop("documents", "lang_documents"), "terms")
    totals = terms.groupBy("lang", "source").agg(F.sum("uses").alias("total"), F.count_if("first").alias("new"))
    groups = documents.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").na.fill(0, ["total", "new"])
    langs = groups.groupBy("lang").agg(F.count(F.lit(1)).alias("sources"), F.sum("total").alias("lang_total"), F.sum("new").alias("terms_all"))
    groups = work.keep(groups.drop("new").join(langs, "lang"), "groups")

    above = (terms.join(groups, ["lang", "source"])
             .selectExpr("lang", "source", "term as item", f"{_share('uses', 'total', 'terms_all')} as p",
                         f"{_share('lang_uses', 'lang_total', 'terms_all')} as q")
             .where("p > q").selectExpr("lang", "source", "item", "((p - q) * (p - q)) div q as value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item"))
    part = lambda rows, name: rows.withColumn("rank", rank).select("lang", "source", F.lit(name).alias("part"), "item", "value", "rank")
    return part(_pairs(terms, groups), "pair").union(part(above, "term").where(F.col("rank") <= most_terms))
