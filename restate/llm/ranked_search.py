"""Ranked lexical search: the best documents for each query, over an index divided by terms.

The index holds a posting list for each term and each shard of documents. Its terms have a few owners,
the first of which owns the rarest. Queries travel in bundles: for each shard, a bundle visits one
owner after the other and carries its documents' scores so far, to which each owner adds its terms'.
All scores are integers, so the order of additions doesn't matter.

As rare terms weigh most, a bundle can soon leave documents behind: one that can't reach the score of
the last place any more, even with all terms that are still to come, is not carried on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from restate.llm.tables import lean, lean_group, pieces, written

# What lies between terms: every ASCII character that is no letter or digit.
BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Documents of a shard; with a bundle's queries, this bounds the scores that a task holds at once.
SHARD_DOCUMENTS = 8192
BUNDLE_QUERIES = 256
# Text of the queries that are searched together; what lies beyond is searched in further rounds.
ROUND_BYTES = 32 << 20
# A term belongs to the owner whose number says how many of these shares of all documents it exceeds.
OWNER_SHARES = (1 / 256, 1 / 32, 1 / 4)
# No term adds more than its weight times this.
MOST = 1_000_000

STATE = "bundle int, shard long, queries array<int>, docs array<int>, scores array<long>"


def terms_of(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """All terms of the texts in order, each with the number of its text."""
    words = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), BREAKS)
    terms = pc.list_flatten(words)
    filled = pc.not_equal(terms, "")
    return pc.list_parent_indices(words).filter(filled).to_numpy(), terms.filter(filled)


def lists(values: np.ndarray, starts: np.ndarray, kind: pa.DataType) -> pa.Array:
    """``values`` cut at ``starts`` into one list for each."""
    return pa.ListArray.from_arrays(pa.array(np.append(starts, len(values)), pa.int32()), pa.array(values, kind))


def query_terms(queries: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``query, term``: the different terms of each query."""
    rows = queries.select(F.col(id_col).alias("query"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            owner, terms = terms_of(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("query").take(pa.array(owner)), terms], ["query", "term"])

    return rows.mapInArrow(lean(run), f"query {rows.schema['query'].dataType.simpleString()}, term string").distinct()


def build_index(docs: DataFrame, vocabulary: pa.Array, id_col: str, text_col: str) -> DataFrame:
    """Posting lists of the vocabulary's terms, and the documents of each shard.

    A row with ``term`` has the places of documents in the shard, how often they hold it and their sizes.
    A row without has ``ids`` and ``sizes`` of the shard's documents, in order of id, nulls first.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    names = ["shard", "term", "docs", "counts", "sizes", "ids"]

    def shard_rows(number: int, ids: pa.Array, sizes: np.ndarray, found: np.ndarray) -> pa.RecordBatch:
        """``found`` has document, term and count of each posting."""
        order = pc.sort_indices(pa.table({"id": ids}), [("id", "ascending")], null_placement="at_start").to_numpy()
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        docs, terms, counts = place[found[0]], found[1], found[2]
        by_term = np.lexsort((docs, terms))
        docs, terms, counts = docs[by_term], terms[by_term], counts[by_term]
        starts = np.flatnonzero(np.diff(terms, prepend=-1))
        none = np.zeros(len(starts) + 1, np.int32)
        own = ids.take(pa.array(order))
        return pa.RecordBatch.from_arrays([
            pa.array(np.full(len(starts) + 1, number, np.int64)),
            pa.concat_arrays([vocabulary.take(pa.array(terms[starts])), pa.nulls(1, pa.string())]),
            lists(docs, np.append(starts, len(docs)), pa.int32()),
            lists(counts, np.append(starts, len(docs)), pa.int32()),
            lists(np.concatenate([sizes[order][docs], sizes[order]]), np.append(starts, len(docs)), pa.int32()),
            pa.ListArray.from_arrays(pa.array(np.append(none, len(own)), pa.int32()), own)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        ids, sizes, found, held = [], [], [], 0
        for batch in pieces(batches, "text"):
            for part in (batch.slice(i, SHARD_DOCUMENTS) for i in range(0, batch.num_rows, SHARD_DOCUMENTS)):
                if held and held + part.num_rows > SHARD_DOCUMENTS:
                    yield shard_rows(number, pa.concat_arrays(ids), np.concatenate(sizes), np.concatenate(found, axis=1))
                    number, ids, sizes, found, held = number + 1, [], [], [], 0
                owner, terms = terms_of(part.column("text"))
                known = pc.index_in(terms, vocabulary)
                hit = known.is_valid().to_numpy(zero_copy_only=False)
                pair, count = np.unique(owner[hit] * len(vocabulary) + known.drop_null().to_numpy(), return_counts=True)
                found.append(np.array([pair // max(1, len(vocabulary)) + held, pair % max(1, len(vocabulary)), count]))
                sizes.append(np.bincount(owner, minlength=part.num_rows))
                ids.append(part.column("id"))
                held += part.num_rows
        if held:
            yield shard_rows(number, pa.concat_arrays(ids), np.concatenate(sizes), np.concatenate(found, axis=1))

    return rows.mapInArrow(lean(run), "shard long, term string, docs array<int>, counts array<int>, sizes array<int>, "
                                      f"ids array<{kind}>")


def visit(top: int, documents: int, total_terms: int, last: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """What an owner does with a bundle: add its terms, then leave behind what can't reach the first ``top``."""
    def add(state: pa.Table, postings: pa.Table) -> pa.Table:
        queries, docs, carried = (pc.list_flatten(state[c]).to_numpy() for c in ("queries", "docs", "scores"))
        places = pc.list_flatten(postings["docs"]).to_numpy()
        size = max(int(x.max()) + 1 if len(x) else 0 for x in (docs, places))
        scores = np.zeros((BUNDLE_QUERIES, size), np.int64)
        scores[queries, docs] = carried
        to_come = np.full(BUNDLE_QUERIES, 0 if last else -1, np.int64)
        for batch in postings.to_batches():
            columns = [batch.column(c) for c in ("docs", "counts", "sizes", "holders", "to_come")]
            for row, weight in enumerate(batch.column("weight").to_pylist()):
                docs, counts, sizes, holders, rest = (c[row].values.to_numpy().astype(np.int64) for c in columns)
                length = 100 - 90 + 90 * sizes * documents // total_terms
                points = weight * (1_000_000_000 * counts // (1000 * counts + 8 * length))
                for query in holders:
                    scores[query, docs] += points
                if not last:
                    to_come[holders] = rest
        for query in np.flatnonzero(to_come >= 0):
            own = scores[query]
            if size > top:
                own[own + to_come[query] < np.partition(own, size - top)[size - top]] = 0
                if last:
                    own[np.argsort(-own, kind="stable")[top:]] = 0
        queries, docs = np.nonzero(scores)
        key = (state if state.num_rows else postings).select(["bundle", "shard"]).slice(0, 1)
        one = np.zeros(1, np.int32)
        return pa.table([*key.columns, lists(queries, one, pa.int32()), lists(docs, one, pa.int32()),
                         lists(scores[queries, docs], one, pa.int64())], ["bundle", "shard", "queries", "docs", "scores"])
    return lean_group(add)


def search_round(docs: DataFrame, queries: DataFrame, id_col: str, text_col: str, query_col: str,
                 query_text_col: str, top: int) -> DataFrame:
    """``query, doc, score`` of the first ``top`` documents of each shard for each query."""
    spark = docs.sparkSession
    wanted = written(query_terms(queries, query_col, query_text_col), "query-terms")
    vocabulary = pa.array([r.term for r in wanted.select("term").distinct().collect()], pa.string())
    index = written(build_index(docs, vocabulary, id_col, text_col), "term-index")
    postings, shards = index.where(F.col("term").isNotNull()), index.where(F.col("term").isNull())
    counts = shards.select(F.explode("sizes").alias("size")).agg(F.count_if(F.col("size") > 0), F.sum("size")).first()
    documents, total_terms = counts[0], counts[1] or 0

    number = F.dense_rank().over(Window.orderBy("query")) - 1
    held = F.col("held")
    owner = sum((held > F.lit(share * documents)).cast("int") for share in OWNER_SHARES)
    later = Window.partitionBy("number").orderBy(-F.col("owner")).rangeBetween(Window.unboundedPreceding, -1)
    terms = written(
        wanted.withColumn("number", number)
        .join(postings.groupBy("term").agg(F.sum(F.size("docs")).alias("held")), "term")
        .withColumn("weight", F.floor(1000 * F.log((F.lit(2.0 * documents) + 2) / (2 * held + 1))))
        .withColumn("owner", owner)
        .withColumn("to_come", F.coalesce(F.sum(F.col("weight") * MOST).over(later), F.lit(0)))
        .groupBy("term", "weight", "owner", F.floor(F.col("number") / BUNDLE_QUERIES).cast("int").alias("bundle"))
        .agg(F.collect_list(F.struct((F.col("number") % BUNDLE_QUERIES).alias("query"), "to_come")).alias("queries"))
        .select("term", "weight", "owner", "bundle", F.col("queries.query").alias("holders"), F.col("queries.to_come").alias("to_come")),
        "term-owners")

    state = spark.createDataFrame([], STATE)
    for stage in range(len(OWNER_SHARES) + 1):
        # The terms of one round are few enough for every task.
        own = postings.join(F.broadcast(terms.where(F.col("owner") == stage).drop("owner")), "term").drop("term", "ids")
        state = (state.groupBy("bundle", "shard").cogroup(own.groupBy("bundle", "shard"))
                 .applyInArrow(visit(top, documents, total_terms, stage == len(OWNER_SHARES)), STATE))
    found = state.select("bundle", "shard", F.inline(F.arrays_zip("queries", "docs", "scores")))
    names = wanted.select("query").distinct().withColumn("number", number)
    places = shards.select("shard", F.posexplode("ids").alias("docs", "doc"))
    return (found.withColumn("number", F.col("bundle") * BUNDLE_QUERIES + F.col("queries"))
            .join(F.broadcast(names), "number").join(places, ["shard", "docs"])
            .select("query", "doc", F.col("scores").alias("score")))


def rank_documents(docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   query_col: str = "item_id", query_text_col: str = "text", top: int = 10) -> DataFrame:
    """The ``top`` documents for each query by the terms they share, rare terms counting most.

    Terms are runs of ASCII letters, ASCII digits and all characters beyond ASCII; A-Z equal a-z. A term
    weighs ``floor(1000 * ln((2N + 2) / (2df + 1)))``, where ``df`` of the ``N`` documents with terms hold
    it. It adds its weight times ``10**9 * tf / (1000 * tf + 8 * m)``, rounded down, to a document that holds
    it ``tf`` times; ``m`` is 10 plus 90 times the document's number of terms over the mean, rounded down.

    Returns query, ``rank`` from 1, document and ``score``, best first and equal scores by id, nulls first.
    Documents that share no term with a query, or only terms of no weight, are not ranked. Null and empty
    texts have no terms. Each row of ``docs`` is ranked by itself, also if ids or texts repeat; rows of
    ``queries`` with one id, or with none, are one query. Without documents or queries the result is empty.
    """
    size = queries.agg(F.sum(F.octet_length(query_text_col))).first()[0] or 0
    rounds = size // ROUND_BYTES + 1
    found = [search_round(docs, queries.where(F.pmod(F.xxhash64(query_col), F.lit(rounds)) == r), id_col, text_col,
                          query_col, query_text_col, top) for r in range(rounds)]
    best = Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("doc").asc_nulls_first())
    return (reduce(DataFrame.unionAll, found).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select(F.col("query").alias(query_col), "rank", F.col("doc").alias(id_col), "score"))
