"""Tests for parsing and cleaning raw feed data. All malformed inputs are synthetic."""

import json

import pytest

from gradyield import schemas
from gradyield.feeds import jobs
from gradyield.sources.pages import classify_pages
from tests.support import (
    assert_same_rows,
    make_date,
    make_timestamp,
    collect_tuples,
    table,
)


def results(*records) -> str:
    return json.dumps({"results": records})


def job_pages(spark, pages):
    defaults = {
        "search_id": 1,
        "page": 1,
        "status": 200,
        "category": "it-jobs",
        "category_pos": 0,
    }
    return table(
        spark,
        schemas.JOB_PAGES,
        pages,
        **defaults,
        load_date=make_date(1),
        fetched_at=make_timestamp(1)
    )


def number_responses(*responses):
    return [
        {"page": i, "status": status, "body": body}
        for i, (status, body) in enumerate(responses, 1)
    ]


def test_unparseable_page_stops_pagination_under_standard_but_not_strict_rules(spark):
    pages = number_responses(
        (200, results({"id": "a"})),
        (503, results({"id": "failed"})),
        (None, None),
        (200, '\n [{"id": "bare"}]'),
        (200, "<html>down</html>"),
        (200, results({"id": "b"})),
        (200, results()),
        (200, results({"id": "too late"})),
    )
    pages = job_pages(spark, pages * 2)
    assert_same_rows(jobs.extract(pages).select("job_id"), [("a",), ("bare",)])
    assert_same_rows(
        jobs.extract(pages, jobs.STRICT_RULES).select("job_id"), [("a",), ("b",)]
    )


def test_malformed_json_or_missing_results_array_yields_no_records(spark):
    malformed = [
        '{"results": [{"id": 1}]',
        '{"results": [{"id": 1}, {"id": ',
        '{"results": [{"id": 1}]} trailing',
        '{"results": [{"id": 1}]}}',
        '{"results":[{"id":"a"}]},"x":1',
        '{"results":[{"id":"a"}]},{"seal":1}',
        '{"results":[{"id":"a"}]}],"x":[1',
        '[{"id":"a"}],"x":1',
        '{"results": [{"id": tru, "title": "x"}]}',
        '{"results": [{"id": 01}]}',
        "{'results': [{'id': 1}]}",
        '[{"id": 1}',
        "42",
        "",
        None,
    ]
    no_results = [
        "{}",
        '{"results": null}',
        '{"results": "none"}',
        '{"results": {"id": 1}}',
    ]
    pages = job_pages(
        spark,
        [{"search_id": i, "body": b} for i, b in enumerate(malformed + no_results)],
    )

    def get_outcomes(rules):
        classified = classify_pages(pages, rules.paging).sort("search_id")
        return [row.outcome for row in classified.collect()]

    assert get_outcomes(jobs.STANDARD_RULES) == ["empty"] * len(malformed + no_results)
    assert get_outcomes(jobs.STRICT_RULES) == ["failed"] * len(malformed) + [
        "empty"
    ] * len(no_results)


def test_strings_are_not_misparsed_as_objects_or_numbers(spark):
    body = results(
        {"category": "{}", "latitude": "30d"},
        {"category": '{"tag": "x"}', "latitude": "0x1p3"},
        {"category": {}, "latitude": "30"},
    )
    records = jobs.extract(job_pages(spark, [{"body": body}])).select(
        "category", "latitude"
    )
    assert_same_rows(records, [("{}", None), ('{"tag": "x"}', None), ("it-jobs", 30.0)])


def test_infinite_coordinates_are_preserved_until_validation(spark):
    record = {
        "job_id": "a",
        "job_title": "b",
        "latitude": float("inf"),
        "longitude": float("nan"),
    }
    cleaned = jobs.transform_extractions(
        table(spark, schemas.JOB_EXTRACTS, [record], record_id=1)
    )
    assert collect_tuples(cleaned, *jobs.COORDINATE_COLUMNS) == [(float("inf"), None)]
    assert collect_tuples(jobs.validate_jobs(cleaned), *jobs.COORDINATE_COLUMNS) == [
        (None, None)
    ]


def test_malformed_value_or_record_does_not_affect_rest_of_page(spark):
    body = r"""{"count": 1.0, "results": [
        {"id": 70, "salary_min": 35866.50, "salary_max": 1e5, "latitude": "north",
         "longitude": -1.5, "company": "just text", "location": null,
         "title": "say \"a\": 1.50, ok", "x": [{"id": 2}]},
        17, null,
        {"id": "007", "salary_min": 12345678.5, "company": {"display_name": "Acme"}}]}"""
    records = jobs.extract(job_pages(spark, [{"body": body}])).sort("position")
    columns = ("job_id", "job_title", "company", "salary_min", "salary_max")
    assert collect_tuples(records, *columns, "latitude", "longitude") == [
        ("70", 'say "a": 1.50, ok', "", "35866.50", "1e5", None, -1.5),
        ("", "", "", None, None, None, None),
        ("", "", "", None, None, None, None),
        ("007", "", "Acme", "12345678.5", None, None, None),
    ]


def test_category_uses_tag_under_standard_rules_and_label_under_strict_rules(spark):
    raw_values = [
        {"tag": "hr-jobs", "label": "HR"},
        {"label": "Law"},
        {"tag": ""},
        "{plain",
        "",
        None,
    ]
    pages = job_pages(
        spark, [{"body": results(*({"category": category} for category in raw_values))}]
    )

    def get_categories(rules):
        return [
            row.category
            for row in jobs.extract(pages, rules).sort("position").collect()
        ]

    requested = "it-jobs"
    assert get_categories(jobs.STANDARD_RULES) == [
        "hr-jobs",
        requested,
        requested,
        "{plain",
        requested,
        requested,
    ]
    assert get_categories(jobs.STRICT_RULES) == ["HR", "Law", "", "", "", ""]


def test_inverted_salary_bounds_are_swapped_only_when_both_are_nonzero(spark):
    cases = {
        ("90000", " 60000\xa0"): (60000.0, 90000.0, 75000.0),
        ("50000", "0"): (50000.0, 0.0, None),
        ("abc", "70000"): (None, 70000.0, None),
        ("5", "-5"): (-5.0, 5.0, 0.0),
        ("1e308", "1e308"): (1e308, 1e308, 1e308),
    }
    raw_df = table(
        spark,
        schemas.JOB_EXTRACTS,
        [{"salary_min": a, "salary_max": b} for a, b in cases],
    )
    ranges = collect_tuples(
        jobs.normalize_salaries(raw_df), "salary_min", "salary_max", "salary_avg"
    )
    assert ranges == list(cases.values())


def test_required_fields_are_checked_before_cleaning_and_constraints_after(spark):
    records = [
        {"job_id": "1", "job_title": ""},
        {"job_id": "1", "job_title": "<b></b>"},
        {"job_id": "1", "job_title": "A repeat does not replace a reject"},
        {"job_id": "01", "job_title": "🚀" * 500},
        {"job_id": "2", "job_title": "x" * 501, "company": " n/a "},
    ]
    rows = [record | {"record_id": i} for i, record in enumerate(records)]
    defaults = {
        "load_date": make_date(1),
        "extracted_at": make_timestamp(1),
        "company": "Acme",
        "category": "it",
    }
    extracts = table(spark, schemas.JOB_EXTRACTS, rows, **defaults)
    cleaned = jobs.transform_extractions(extracts)
    assert dict(
        collect_tuples(jobs.validate_jobs(cleaned), "record_id", "violations")
    ) == {
        1: [("job_title", "not_null")],
        3: [],
        4: [("company", "not_null"), ("job_title", "max_length")],
    }
    funnel = jobs.compute_funnel_stats(extracts, cleaned, jobs.EXTRACTION_KEY)
    assert collect_tuples(
        funnel, "rows_read", "rows_invalid", "duplicates_removed"
    ) == [(5, 1, 1)]
