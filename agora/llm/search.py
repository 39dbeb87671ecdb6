"""Rank documents for search items by exact integer scores, computed as products of dense matrices.

Every item is a row of term weights and every document a column of term
impacts, both over the items' vocabulary only.  Tiles of the two are multiplied as
64-bit floats by the machine's linear algebra library.  All entries are whole numbers, and a tile
holds so few terms that no partial sum reaches 2^53, so the products are exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.llm.best import best_places, best_rows
from agora.llm.text import stored

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII; only A-Z lose their case.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
ITEMS_PER_BLOCK = 500
TERMS_PER_TILE = 2_048
DOCS_PER_TILE = 512
# The impact of a term stays below this.
MAX_IMPACT = 1_000_000

COUNTS = "doc_id long, n long, terms array<int>, times array<int>"
HITS = pa.schema([("item", pa.int32()), ("doc_id", pa.int64()), ("score", pa.int64())])


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a whole text in order."""
    return (text or "").encode("utf-8", "replace").translate(TERM_BYTES).split()


def term_weight(documents: int, holding: int) -> int:
    """Weight of a term that ``holding`` of ``documents`` documents hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def impacts(times: np.ndarray, length: np.ndarray, documents: int, terms: int) -> np.ndarray:
    """Impact of terms found ``times`` times in documents of ``length`` terms; long documents count for less."""
    size = 50 + 50 * length * documents // terms
    return 1_000_000_000 * times // (1000 * times + 20 * size)


def _term_counts(batches: Iterator[pa.RecordBatch], vocabulary: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths, terms, times = [], [], []
        for text in batch["text"]:
            found = terms_of(text.as_py())
            counts = Counter(filter(None.__ne__, map(vocabulary.get, found)))
            lengths.append(len(found))
            terms.append(list(counts))
            times.append(list(counts.values()))
        columns = [batch["doc_id"], pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int32()))]
        yield pa.record_batch(columns, names=["doc_id", "n", "terms", "times"])


def _tile_scores(weights: np.ndarray, n_items: int, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, n_docs: int) -> np.ndarray:
    """Scores of ``n_docs`` documents for every item.

    ``weights`` has a column of term, item and weight for every term of an item; ``rows`` (terms), ``columns`` (documents) and ``values`` hold
    the impacts.  Only terms that both sides hold are in a tile.
    """
    scores = np.zeros((n_items, n_docs), np.int64)
    terms = np.unique(rows)
    width = min(TERMS_PER_TILE, 2**53 // (MAX_IMPACT * int(max(1, weights[2].max(initial=1)))))
    for first in range(0, len(terms), width):
        tile = terms[first : first + width]

        def dense(by_term: np.ndarray, others: np.ndarray, entries: np.ndarray, size: int, tile=tile) -> np.ndarray:
            at = np.minimum(np.searchsorted(tile, by_term), len(tile) - 1)
            held = tile[at] == by_term
            matrix = np.zeros((len(tile), size))
            matrix[at[held], others[held]] = entries[held]
            return matrix

        scores += (dense(*weights, n_items).T @ dense(rows, columns, values, n_docs)).astype(np.int64)
    return scores


def _best_documents(batches: Iterator[pa.RecordBatch], weights: np.ndarray, n_items: int, documents: int, terms: int, k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` best documents of a task for every item, kept up to date tile by tile."""
    kept = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * n_items
    limits = np.zeros(n_items, np.int64)
    for batch in batches:
        for start in range(0, len(batch), DOCS_PER_TILE):
            tile = batch.slice(start, DOCS_PER_TILE)
            tile = tile.take(pc.sort_indices(tile["doc_id"]))
            ids, sizes = tile["doc_id"].to_numpy(), pc.list_value_length(tile["terms"]).to_numpy()
            columns = np.repeat(np.arange(len(tile)), sizes)
            found, times = (tile[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
            values = impacts(times, tile["n"].to_numpy()[columns], documents, terms)
            scores = _tile_scores(weights, n_items, found, columns, values, len(tile))
            # A document with the lowest score kept may still win by its id.
            for item in np.flatnonzero(scores.max(axis=1) >= np.maximum(limits, 1)):
                hits = np.flatnonzero(scores[item] >= max(limits[item], 1))
                all_ids, all_scores = np.concatenate([kept[item][0], ids[hits]]), np.concatenate([kept[item][1], scores[item, hits]])
                by_id = np.argsort(all_ids, kind="stable")
                best = by_id[best_places(all_scores[by_id], k)]
                kept[item] = all_ids[best], all_scores[best]
                limits[item] = all_scores[best[-1]] if len(best) == k else 0
    items = np.repeat(np.arange(len(kept), dtype=np.int32), [len(ids) for ids, _ in kept])
    yield pa.record_batch([items, *(np.concatenate([x[i] for x in kept]) if kept else np.zeros(0, np.int64) for i in (0, 1))], schema=HITS)


def ranked_documents(
    docs: DataFrame, items: DataFrame, k: int = 50, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """The ``k`` documents that match each item best.

    A term weighs more the fewer documents hold it; a document's score is the sum over the item's terms, once each, of
    weight times impact (:func:`impacts`).  Whole texts are counted, and every document is
    compared with every item.  Items are the query set: they are taken in blocks of
    about 500, and only a block's terms are ever on the driver.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``: documents with a
    score above 0 only, equal scores by ascending ``doc_id``.  Ids of documents are integers;
    documents without one count in the statistics but are not returned.  Repeated documents
    are ranked each on their own.  Rows of ``items`` that share an id are one item with the terms of all.  Null and empty texts have no terms and match nothing.
    """
    spark = docs.sparkSession
    given = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    asked = items.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text"))
    n_blocks = max(1, math.ceil(asked.count() / ITEMS_PER_BLOCK))
    block_of = F.pmod(F.xxhash64("item_id"), F.lit(n_blocks))

    results = []
    for block in range(n_blocks):
        wanted: dict[object, set[bytes]] = {}
        for row in asked.where(block_of == block).toLocalIterator():
            wanted.setdefault(row["item_id"], set()).update(terms_of(row["text"]))
        vocabulary = {term: i for i, term in enumerate(sorted(set().union(*wanted.values())))}
        counts = stored(spark, given.mapInArrow(lambda batches, v=vocabulary: _term_counts(batches, v), COUNTS), "search_terms")
        documents, terms = counts.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
        holding = dict(counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # one row per term of the block

        entries = [(vocabulary[w], item) for item, words in enumerate(wanted.values()) for w in words]
        weights = np.array([(term, item, term_weight(documents, holding.get(term, 0))) for term, item in entries], np.int64).reshape(-1, 3).T

        def score(batches, sent=spark.sparkContext.broadcast(weights), sizes=(len(wanted), documents, terms)):
            return _best_documents(batches, sent.value, *sizes, k)

        hits = counts.where("doc_id is not null and size(terms) > 0").mapInArrow(score, "item int, doc_id long, score long")
        names = spark.createDataFrame(list(enumerate(wanted)), asked.select(F.lit(0).alias("item"), "item_id").schema)
        results.append(best_rows(hits, ["item"], [F.desc("score"), F.asc("doc_id")], k).join(F.broadcast(names), "item"))
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found.select("item_id", "rank", "doc_id", "score")
