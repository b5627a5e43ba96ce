"""Detect benchmark contamination in training documents."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradyield.llm.frames import add_prefix_sums, workspace
from gradyield.llm.positional_index import (
    build_index,
    get_indexed_documents,
    search_windows,
)
from gradyield.session import materialize

WINDOW_WORDS = 10
BLOCK_BYTES = 2 << 20


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit`` (contaminated words) and ``items`` per document.

    ``items`` holds the distinct ids of the matched benchmark items as sorted strings. An item with
    a null id counts toward ``n_hit`` but is not listed. Null texts have no words, documents with a
    null id are dropped, and the rest are deduplicated by id. The index is rebuilt on every call. To
    check several benchmarks, write ``build_index(docs)`` to a table and call
    ``find_contaminated_spans`` on it.
    """
    with workspace(docs.sparkSession) as checkpoint:
        index = checkpoint(build_index(docs))
        spans = find_contaminated_spans(index, benchmark, window, slop)
        doc_window = Window.partitionBy("doc_id").orderBy("start")
        prev_max_end = F.max("end").over(
            doc_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        new_word_count = F.greatest(
            F.col("end") - F.greatest("start", prev_max_end), F.lit(0)
        )
        hits = (
            spans.withColumn("fresh", new_word_count)
            .groupBy("doc_id")
            .agg(
                F.sum("fresh").alias("n_hit"),
                F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias(
                    "items"
                ),
            )
        )
        report = (
            get_indexed_documents(index)
            .join(hits, "doc_id", "left")
            .fillna({"n_hit": 0})
        )
        report = report.withColumn("items", F.coalesce("items", F.array()))
        return materialize(report, "contamination")


def find_contaminated_spans(
    index: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find spans of indexed documents that match ``window`` consecutive words of a benchmark item.

    Returns ``doc_id``, ``item_id``, the word positions ``start`` and ``end``, and ``exact``, which
    is false when up to ``slop`` other words interrupt the match. An item shorter than ``window`` is
    treated as a single window, and an item with no words never matches. The benchmark is broadcast
    in blocks of ``block_bytes`` (plus the item that crosses the boundary). Each block requires one
    pass over the posting lists of its terms.
    """
    items = benchmark.select("item_id", F.col("text").cast("binary").alias("bytes"))
    items = items.filter(F.length("bytes") > 0).distinct()
    items = add_prefix_sums(
        items, ["item_id", "bytes"], query=F.lit(1), offset=F.length("bytes")
    )
    items = materialize(
        items.withColumn("block", F.expr(f"offset div {block_bytes}")), "items"
    )
    last_block = items.agg(F.max("block")).first()[0] or 0
    blocks = (
        items.filter(F.col("block") == block_id) for block_id in range(last_block + 1)
    )
    block_spans = [
        search_windows(index, block.toArrow(), window, slop) for block in blocks
    ]
    spans = reduce(DataFrame.union, block_spans).join(
        items.select("query", "item_id"), "query"
    )
    return spans.select("doc_id", "item_id", "start", "end", "exact")
