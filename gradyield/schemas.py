"""Schemas, keys and constraints for all landing and warehouse tables. Schemas are never inferred."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Field:
    """A column definition, including constraints that Parquet cannot enforce."""

    name: str
    type: str = "string"
    required: bool = False
    max_length: int | None = None
    default: str | None = None
    comment: str | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table definition. ``listed`` tables appear in the catalog; the others hold internal state."""

    name: str
    comment: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    partition: str | None = None
    listed: bool = True

    @classmethod
    def of(cls, name: str, comment: str, df: DataFrame, **options) -> "TableSpec":
        """Create a spec from the schema of ``df``."""
        fields = tuple(Field(column, data_type) for column, data_type in df.dtypes)
        return cls(name, comment, fields, **options)

    @classmethod
    def from_dict(cls, spec: dict) -> "TableSpec":
        """Deserialize a spec from the output of ``dataclasses.asdict``."""
        fields = tuple(Field(**field) for field in spec["fields"])
        return cls(**{**spec, "fields": fields, "key": tuple(spec["key"])})

    def described(self, comments: Mapping[str, str]) -> "TableSpec":
        """Return a copy with column comments set from ``comments``, keyed by column name."""
        fields = (
            replace(f, comment=comments.get(f.name, f.comment)) for f in self.fields
        )
        return replace(self, fields=tuple(fields))

    def variant(
        self, name: str, comment: str, *extra_fields: Field, **options
    ) -> "TableSpec":
        """Derive a new spec with the same columns, followed by ``extra_fields``."""
        return replace(
            self,
            name=name,
            comment=comment,
            fields=self.fields + extra_fields,
            **options,
        )

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def text_columns(self) -> list[str]:
        return [field.name for field in self.fields if field.type == "string"]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the schema's columns in order; missing ones get their default or null."""
        input_columns = set(df.columns)

        def source_expr(field: Field) -> str:
            return (
                field.name if field.name in input_columns else field.default or "NULL"
            )

        return df.selectExpr(
            *(f"CAST({source_expr(f)} AS {f.type}) AS {f.name}" for f in self.fields)
        )


def _make_fields(data_type: str, *names: str, **constraints) -> tuple[Field, ...]:
    return tuple(Field(name, data_type, **constraints) for name in names)


_NOW = "localtimestamp()"
_LOAD_TIMESTAMP = Field(
    "load_timestamp", "timestamp_ntz", default=_NOW, comment="Latest load"
)

JOB_LISTINGS = TableSpec(
    "job_listings",
    "History of job postings: one row per posting and day on which it was seen",
    (
        Field(
            "job_id", required=True, max_length=255, comment="Id given by the job board"
        ),
        Field(
            "load_date",
            "date",
            required=True,
            comment="Day of the run that saw the posting",
        ),
        Field("job_title", required=True, max_length=500),
        Field("company", required=True, max_length=500),
        Field("description"),
        Field("salary_min", "double"),
        Field("salary_max", "double"),
        Field("salary_avg", "double", comment="Midpoint of the yearly pay range"),
        Field("posting_date", "date"),
        Field("extracted_at", "timestamp_ntz", default=_NOW),
        Field("location", max_length=500),
        Field("city", max_length=255),
        Field("state", max_length=100),
        Field("latitude", "double"),
        Field("longitude", "double"),
        Field(
            "category",
            required=True,
            max_length=255,
            comment="Decides the occupation group",
        ),
        Field("contract_type", max_length=100),
        Field("contract_time", max_length=100),
        Field("redirect_url"),
    ),
    key=("job_id", "load_date"),
    partition="load_date",
)

INSTITUTIONS = TableSpec(
    "institutions",
    "Latest known cost, debt and earnings of each college",
    (
        Field("institution_id", "bigint", required=True),
        Field("institution_name", max_length=500),
        Field("state", max_length=10),
        Field("city", max_length=255),
        Field("zip_code", max_length=20),
        Field("region_id", "bigint"),
        Field("website", max_length=500),
        Field("school_type", "bigint", comment="Main degree level, 0 to 4"),
        Field("ownership", "bigint", comment="1 public, 2 non-profit, 3 for-profit"),
        Field("student_size", "bigint"),
        Field("admission_rate", "double"),
        *_make_fields(
            "double", "tuition_in_state", "tuition_out_of_state", "avg_net_price"
        ),
        Field(
            "federal_grants",
            "double",
            comment="Overall median net price, despite the name",
        ),
        Field(
            "loans_amount", "double", comment="Median net price at this degree level"
        ),
        *_make_fields(
            "double",
            "earnings_10yrs",
            "earnings_6yrs",
            "median_debt",
            "completion_rate",
        ),
        _LOAD_TIMESTAMP,
    ),
    key=("institution_id",),
)

PROJECTION_MEASURES = (
    "employment_2024",
    "employment_2034",
    "employment_change_2024_2034",
    "employment_percent_change_2024_2034",
    "occupational_openings_2024_2034_annual_avg",
    "median_annual_wage_2024",
)

EMPLOYMENT_PROJECTIONS = TableSpec(
    "employment_projections",
    "Ten-year projections, one row per occupation and job title, measures as published text",
    (
        *_make_fields("string", "occupation_title", "job_title", max_length=500),
        Field("occupation_code", max_length=20),
        *_make_fields("string", *PROJECTION_MEASURES, max_length=50),
        Field("typical_entry_level_education", max_length=200),
        Field("education_code", max_length=10),
        Field("work_experience_in_related_occupation", max_length=100),
        Field("workex_code", max_length=10),
        Field("typical_on_the_job_training", max_length=100),
        Field("tr_code", max_length=10),
        _LOAD_TIMESTAMP,
    ),
    key=("occupation_code", "job_title"),
)

LAYOFF_EVENTS = TableSpec(
    "layoff_events",
    "Notices of layoffs and closures",
    (
        Field("state", max_length=100),
        Field("company", max_length=500),
        Field("city", max_length=255),
        Field("number_of_workers", "bigint"),
        Field(
            "warn_received_date", "timestamp_ntz", comment="When the notice was filed"
        ),
        Field("effective_date", "timestamp_ntz"),
        *_make_fields("string", "closure_layoff", "layoffduration", max_length=50),
        *_make_fields("string", "region", "county", max_length=100),
        Field("industry", max_length=255),
        _LOAD_TIMESTAMP,
    ),
    key=("company", "effective_date", "state"),
)


def _make_lookup_spec(name: str, key_column: str) -> TableSpec:
    fields = _make_fields("string", key_column, "occupation_group")
    return TableSpec(
        name,
        f"Occupation group of each {key_column}, kept by hand",
        fields,
        (key_column,),
    )


CATEGORY_LOOKUP = _make_lookup_spec("lookup_job_categories", "category")
INDUSTRY_LOOKUP = _make_lookup_spec("lookup_industries", "industry")
OCCUPATION_LOOKUP = _make_lookup_spec("lookup_occupations", "occupation_title")

_PAGE_FIELDS = (
    Field("page", "int"),
    Field("load_date", "date"),
    Field("fetched_at", "timestamp_ntz"),
)
_RESPONSE_FIELDS = (Field("status", "int"), Field("body"))
_LINE_FIELDS = (Field("line_id", "bigint"), Field("load_timestamp", "timestamp_ntz"))

RAW_JOB_FIELDS = (
    *_make_fields(
        "string",
        "job_id",
        "job_title",
        "company",
        "salary_min",
        "salary_max",
        "description",
    ),
    *_make_fields(
        "string",
        "posting_date",
        "location",
        "category",
        "contract_type",
        "contract_time",
    ),
    *_make_fields("double", "latitude", "longitude"),
    Field("redirect_url"),
)

JOB_PAGES = TableSpec(
    "job_pages",
    "Final response for each page of a job search",
    (
        Field("search_id", "bigint"),
        *_PAGE_FIELDS,
        Field("category"),
        Field("category_pos", "int"),
        *_RESPONSE_FIELDS,
    ),
)
JOB_EXTRACTS = TableSpec(
    "job_extracts",
    "Uncleaned job records; those sharing load_date and extracted_at are one extraction",
    (
        Field("record_id", "bigint"),
        Field("load_date", "date"),
        Field("extracted_at", "timestamp_ntz"),
        *RAW_JOB_FIELDS,
    ),
)
INSTITUTION_PAGES = TableSpec(
    "institution_pages",
    "Final response for each page of the institution listing",
    (Field("crawl_id", "bigint"), *_PAGE_FIELDS, *_RESPONSE_FIELDS),
)
PROJECTION_LINES = TableSpec(
    "projection_lines",
    "Lines of projection files as written; those sharing load_timestamp are one load",
    (
        *_LINE_FIELDS,
        *(
            Field(name)
            for name in EMPLOYMENT_PROJECTIONS.text_columns
            if name != "job_title"
        ),
    ),
)
LAYOFF_LINES = TableSpec(
    "layoff_lines",
    "Lines of layoff files as written; those sharing load_timestamp are one load",
    (
        *_LINE_FIELDS,
        *(Field(name) for name in LAYOFF_EVENTS.columns if name != "load_timestamp"),
    ),
)

FEED_TABLES = (JOB_LISTINGS, INSTITUTIONS, EMPLOYMENT_PROJECTIONS, LAYOFF_EVENTS)
LOOKUP_TABLES = (CATEGORY_LOOKUP, INDUSTRY_LOOKUP, OCCUPATION_LOOKUP)
LANDING_TABLES = (
    JOB_PAGES,
    JOB_EXTRACTS,
    INSTITUTION_PAGES,
    PROJECTION_LINES,
    LAYOFF_LINES,
)
TABLE_SPECS = {
    spec.name: spec for spec in (*FEED_TABLES, *LOOKUP_TABLES, *LANDING_TABLES)
}
