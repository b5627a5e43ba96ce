"""Coverage checks and mapping suggestions for maintainers of the lookup tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradyield.functions.text import words
from gradyield.models import staging
from gradyield.models.taxonomy import get_unambiguous_mappings
from gradyield.operators.joins import attach, union_by_name
from gradyield.operators.similarity import find_best_matches
from gradyield.session import materialize
from gradyield.sources.dataset import TableProvider

_FACTS_BY_LOOKUP_TYPE = {
    "CATEGORY": "job_listings",
    "INDUSTRY": "layoff_events",
    "OCCUPATION_TITLE": "employment_projections",
}


def lookup_coverage(tables: TableProvider) -> DataFrame:
    """Return raw values that are null or whose lookup entry is missing, duplicated or has no group."""
    fact_values = (
        tables[_FACTS_BY_LOOKUP_TYPE[lookup_type]].selectExpr(
            f"'{lookup_type}' AS lookup_type", f"{lookup.key[0]} AS raw_value"
        )
        for lookup_type, lookup in staging.LOOKUP_TYPES.items()
    )
    join_keys = ["lookup_type", "raw_value"]
    fact_counts = (
        union_by_name(*fact_values)
        .groupBy(*join_keys)
        .agg(F.count("*").alias("fact_rows"))
    )
    lookup_counts = (
        staging.stg_lookups(tables)
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("lookup_rows"),
            F.count("occupation_group").alias("groups"),
        )
    )
    problem_expr = """CASE WHEN raw_value IS NULL THEN 'null_value'
                      WHEN lookup_rows IS NULL THEN 'missing'
                      WHEN lookup_rows > 1 THEN 'repeated'
                      WHEN groups = 0 THEN 'null_group' END AS problem"""
    return (
        fact_counts.join(lookup_counts, join_keys, "left")
        .selectExpr(
            *join_keys,
            problem_expr,
            "fact_rows",
            "zeroifnull(lookup_rows) AS lookup_rows",
        )
        .filter("problem IS NOT NULL")
    )


def suggest_lookup_mappings(
    tables: TableProvider, min_similarity: float = 0.5
) -> DataFrame:
    """Suggest the most similar key in the same lookup, and its group, for each unmapped value.

    A similarity of 1 means that the two differ only in case, whitespace, punctuation or word order.
    Keys that map to no group or to multiple groups are never suggested.
    """
    unmapped = materialize(
        _build_word_sets(lookup_coverage(tables).filter("problem = 'missing'")), "gaps"
    )
    candidates = _build_word_sets(get_unambiguous_mappings(staging.stg_lookups(tables)))
    candidate_mappings = candidates.selectExpr(
        "text AS match",
        "raw_value AS similar_key",
        "occupation_group AS suggested_group",
    )
    return (
        unmapped.join(find_best_matches(unmapped, candidates, min_similarity), "text")
        .transform(attach, candidate_mappings, ["match"])
        .select(
            "lookup_type",
            "raw_value",
            "fact_rows",
            "similar_key",
            "suggested_group",
            "similarity",
        )
    )


def _build_word_sets(df: DataFrame) -> DataFrame:
    """Tokenize raw values, prefixing tokens with the lookup type so matches never cross lookups."""
    prefixed_words = F.transform(
        words("raw_value"), lambda word: F.concat_ws(":", "lookup_type", word)
    )
    text = F.concat_ws(":", "lookup_type", "raw_value")
    return df.withColumns({"text": text, "words": prefixed_words})
