"""Free-text search over leads: the best matches for many searches at once.

Leads are dealt into blocks and searches into parts, and each task answers one part of the
searches from one block of leads. A task reads a lead only if it can still be among the best
with the less weighty words of the search, and gives back no more than the best leads, so that
pairs of searches and leads are never written or shuffled. The best of all blocks are those
of a full scan.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadforge.operators.analytics import small_dimension
from leadforge.session import checkpointed

_WORD = r"[\p{L}\p{M}\p{Nd}]+"
_BLOCK_WORDS = 4_000_000  # words of the leads in one block
_PART_SEARCHES = 60_000
_MARGIN = 1e-5  # more than rounding can make of two scores


def words_of(text: Column) -> Column:
    """Runs of letters, marks and decimal digits, in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD), F.lit(0))


def weighted_leads(leads: DataFrame, words: DataFrame) -> tuple[DataFrame, int]:
    """``(id, words)``: for each lead, those of its name's, investors' and city's words that
    ``words`` holds, with the BM25 score (impact) that each gives it; and the number of words
    in all leads."""
    text = F.concat_ws(" ", "startup_name", "investor_names", "city")
    docs = leads.select("id", words_of(text).alias("own")).withColumn("length", F.size("own"))
    n_leads, total = docs.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    per_word = docs.select(F.explode(F.array_distinct("own")).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    rarity = F.log(1 + (F.lit(n_leads) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    rare = per_word.join(words, "word", "left_semi").select("word", rarity.alias("rarity")).transform(checkpointed)
    known = docs.select("id", "length", F.explode("own").alias("word")).join(small_dimension(rare, 200_000), "word")
    counts = known.groupBy("id", "length", "word", "rarity").agg(F.count("*").alias("f"))
    mean = total / n_leads if total else 1.0
    impact = F.col("rarity") * 2.2 * F.col("f") / (F.col("f") + 0.3 + 0.9 * F.col("length") / F.lit(mean))
    return counts.groupBy("id").agg(F.collect_list(F.struct("word", impact.alias("impact"))).alias("words")), total


class _Postings(NamedTuple):
    """The leads of a block that hold one word."""

    leads: np.ndarray  # ascending
    impacts: np.ndarray
    falling: np.ndarray  # places in the two above, by falling impact


def _postings(ids: pa.Array, words: pa.ListArray) -> dict[str, _Postings]:
    """By word; leads are numbered in the order of their ids."""
    number = np.empty(len(ids), dtype=np.int64)
    number[pc.sort_indices(ids).to_numpy()] = np.arange(len(ids))
    lead, flat = number[pc.list_parent_indices(words).to_numpy()], words.flatten()
    names, impact = flat.field("word").dictionary_encode(), flat.field("impact").to_numpy()
    code = names.indices.to_numpy()
    order = np.lexsort((lead, code))
    ends = np.cumsum(np.bincount(code, minlength=len(names.dictionary)))
    out = {}
    for word, start, end in zip(names.dictionary.to_pylist(), [0, *ends], ends):
        own = order[start:end]
        out[word] = _Postings(lead[own], impact[own], np.argsort(-impact[own], kind="stable"))
    return out


def _best_leads(own: list[_Postings], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and scores of the ``k`` best leads for a search with these words."""
    heavy = sorted(own, key=lambda p: -p.impacts[p.falling[0]])
    # k leads reach at least this much.
    bar = max((p.impacts[p.falling[k - 1]] for p in own if len(p.leads) >= k), default=0.0)
    rest = sum(p.impacts[p.falling[0]] for p in own)
    leads, scores = [], []
    for p in heavy:
        # A lead is looked for under the weightiest word it shares, so only lighter ones can add to that.
        rest -= p.impacts[p.falling[0]]
        near = p.falling[: np.searchsorted(-p.impacts[p.falling], rest + _MARGIN - bar, side="right")]
        found, score = p.leads[near], np.zeros(len(near))
        for q in own:
            at = np.minimum(np.searchsorted(q.leads, found), len(q.leads) - 1)
            score += np.where(q.leads[at] == found, q.impacts[at], 0.0)
        if len(score) >= k:
            bar = max(bar, np.partition(score, -k)[-k])
        leads.append(found)
        scores.append(score)
    lead, score = np.concatenate(leads), np.concatenate(scores)
    high = score >= bar - _MARGIN
    lead, first = np.unique(lead[high], return_index=True)
    score = score[high][first]
    best = np.lexsort((lead, -np.round(score, 6)))[:k]
    return lead[best], score[best]


def _answers(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(leads: pa.Table, searches: pa.Table) -> pa.Table:
        schema = pa.schema([("asked", pa.int64()), ("id", pa.string()), ("score", pa.float64())])
        if not leads.num_rows or not searches.num_rows:
            return schema.empty_table()
        ids = pa.concat_arrays(leads["id"].chunks)
        postings = _postings(ids, pa.concat_arrays(leads["words"].chunks))
        asked, found, scores = [], [np.empty(0, dtype=np.int64)], [np.empty(0)]
        for number, terms in zip(searches["asked"].to_pylist(), searches["terms"].to_pylist()):
            own = [postings[w] for w in terms if w in postings]
            if own:
                lead, score = _best_leads(own, k)
                asked.append(np.full(len(lead), number))
                found.append(lead)
                scores.append(score)
        in_order = ids.take(pc.sort_indices(ids))
        numbers = np.concatenate([np.empty(0, dtype=np.int64), *asked])
        return pa.table([pa.array(numbers), in_order.take(pa.array(np.concatenate(found))), pa.array(np.concatenate(scores))], schema=schema)

    return run


def search_leads(searches: DataFrame, leads: DataFrame, k: int = 20, search: str = "search") -> DataFrame:
    """``(search, rank, id, score)``: the ``k`` best leads for each distinct text of ``search``.

    Scores are rounded to 6 decimals; equal ones are ranked by id. Leads that share no word
    with a search are never found. Searches with the same words are answered once.
    """
    texts = searches.select(F.col(search).alias("search")).filter("search is not null").distinct()
    texts = texts.withColumn("terms", F.array_sort(F.array_distinct(words_of(F.col("search")))))
    asked = texts.select("terms").distinct().filter(F.size("terms") > 0).withColumn("asked", F.monotonically_increasing_id()).transform(checkpointed)
    weighted, n_words = weighted_leads(leads, asked.select(F.explode("terms").alias("word")).distinct())

    n_blocks, n_parts = math.ceil(n_words / _BLOCK_WORDS) or 1, math.ceil(asked.count() / _PART_SEARCHES) or 1
    block, part = F.pmod(F.xxhash64("id"), F.lit(n_blocks)), F.pmod(F.xxhash64("asked"), F.lit(n_parts))
    every = {n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint"))) for n in (n_blocks, n_parts)}
    dealt_leads = weighted.filter("id is not null").select("id", "words", block.alias("block"), every[n_parts].alias("part"))
    dealt_searches = asked.select("asked", "terms", part.alias("part"), every[n_blocks].alias("block"))
    found = dealt_leads.groupBy("block", "part").cogroup(dealt_searches.groupBy("block", "part")).applyInArrow(_answers(k), "asked bigint, id string, score double")

    order = Window.partitionBy("asked").orderBy(F.desc("score"), "id")
    best = found.withColumn("score", F.round("score", 6)).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return texts.join(asked, "terms").join(best, "asked").select("search", "rank", "id", "score")


# Expected-result SQL (DuckDB): a full scan of all leads for every search.
SEARCH_LEADS_SQL = r"""
WITH d AS (SELECT id, regexp_extract_all(lower(concat_ws(' ', startup_name, investor_names, city)), '[\p{L}\p{M}\p{Nd}]+') AS ws FROM stored_leads),
c AS (SELECT count(*) AS nl, avg(len(ws)) AS mean FROM d),
p AS (SELECT id, len(ws) AS l, unnest(ws) AS w FROM d),
f AS (SELECT id, l, w, count(*) AS f FROM p GROUP BY ALL),
n AS (SELECT w, count(*) AS n FROM f GROUP BY w),
s AS (SELECT DISTINCT startup_name AS search FROM archive_snapshot WHERE startup_name IS NOT NULL),
q AS (SELECT DISTINCT search, unnest(regexp_extract_all(lower(search), '[\p{L}\p{M}\p{Nd}]+')) AS w FROM s),
r AS (SELECT search, id, round(sum(ln(1 + (nl - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * l / mean)), 6) AS score
      FROM q JOIN f USING (w) JOIN n USING (w), c GROUP BY search, id)
SELECT search, row_number() OVER (PARTITION BY search ORDER BY score DESC, id)::INT AS rank, id, score FROM r
QUALIFY rank <= 20"""
