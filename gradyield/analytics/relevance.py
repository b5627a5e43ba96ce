"""Score the relevance of each institution's degrees to the jobs in each occupation group.

The source tables include an institution's degree level but not its fields of study, so relevance is
based on level only. The fit is 1 if a job requires exactly that level, halves for each level by
which the graduate is overqualified, and is 0 if the job requires a higher level.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradyield.functions.numbers import weighted_mean
from gradyield.models.entities import get_current_occupations, get_latest_postings
from gradyield.models.taxonomy import add_distinct_occupation_groups
from gradyield.operators.joins import attach, cross_join_dimension, union_by_name
from gradyield.sources.dataset import TableProvider

# Education codes run from 1 (doctorate) to 8 (no schooling). These are the codes that degree
# levels 1 to 4 (certificate, associate, bachelor, graduate) qualify for.
EDUCATION_CODE_BY_DEGREE_LEVEL = (5, 4, 3, 2)

OVERQUALIFICATION_DECAY = 0.5


def education_rank(column: str = "education_code") -> Column:
    """Convert an education code to a numeric rank, with both graduate degrees ranked equally."""
    code = F.col(column).try_cast("double")
    return F.when(
        code.between(1, 8), F.greatest(code, F.lit(min(EDUCATION_CODE_BY_DEGREE_LEVEL)))
    )


def compute_degree_level_fit(tables: TableProvider) -> DataFrame:
    """Compute the mean fit of projected openings and postings per group and degree level.

    A posting's required education is the lowest among the occupations that list its title.
    """
    projections = tables["employment_projections"]
    openings = get_current_occupations(projections, "education_code").select(
        "occupation_title", education_rank().alias("step"), "annual_openings"
    )
    title = F.lower("job_title").alias("title")
    rank_by_title = projections.groupBy(title).agg(
        F.max(education_rank()).alias("step")
    )
    postings = (
        get_latest_postings(tables["job_listings"], "job_title", "category")
        .groupBy(title, "category")
        .count()
        .transform(attach, rank_by_title, ["title"], "left")
        .groupBy("category", "step")
        .agg(F.sum("count").alias("postings"))
    )
    demand = union_by_name(
        add_distinct_occupation_groups(openings, tables["lookup_occupations"]),
        add_distinct_occupation_groups(postings, tables["lookup_job_categories"]),
    )
    excess_levels = F.col("step") - F.col("awarded")
    fit = F.when(excess_levels < 0, 0.0).otherwise(
        F.pow(F.lit(OVERQUALIFICATION_DECAY), excess_levels)
    )
    return (
        demand.select(
            "*",
            F.posexplode(F.lit(list(EDUCATION_CODE_BY_DEGREE_LEVEL))).alias(
                "i", "awarded"
            ),
        )
        .groupBy("occupation_group", (F.col("i") + 1).alias("degree_level"))
        .agg(
            weighted_mean(fit, F.col("annual_openings")).alias("opening_fit"),
            weighted_mean(fit, F.col("postings")).alias("posting_fit"),
        )
    )


def score_degree_job_relevance(tables: TableProvider) -> DataFrame:
    """Return one row per institution and group, with a ``relevance_score`` from 0 to 100.

    The score is the mean of the opening and posting fits multiplied by the completion rate. Missing
    completion rates are imputed with the national mean. ``group_rank`` ranks the groups within each
    institution. The score is null if the degree level or all entry-level education is unknown.
    """
    fit = F.expr("coalesce((opening_fit + posting_fit) / 2, opening_fit, posting_fit)")
    rank_window = Window.partitionBy("degree_level").orderBy(
        F.round("fit", 9).desc(), "occupation_group"
    )
    level_struct = F.struct(
        "degree_level", F.struct("opening_fit", "posting_fit", "fit", "group_rank")
    )
    group_fits = (
        compute_degree_level_fit(tables)
        .withColumn("fit", fit)
        .withColumn(
            "group_rank", F.when(F.isnotnull("fit"), F.row_number().over(rank_window))
        )
        .groupBy("occupation_group")
        .agg(F.sort_array(F.collect_list(level_struct))["col2"].alias("levels"))
    )
    institutions = tables["institutions"]
    reported_rate = F.expr("IF(completion_rate BETWEEN 0 AND 1, completion_rate, NULL)")
    completion_rate = F.coalesce(
        reported_rate, institutions.agg(F.avg(reported_rate)).scalar()
    )
    schools = institutions.select(
        "institution_id",
        "institution_name",
        "school_type",
        completion_rate.alias("completion_rate"),
    )
    school_level_fit = F.when(
        F.col("school_type").between(1, len(EDUCATION_CODE_BY_DEGREE_LEVEL)),
        F.expr("element_at(levels, int(school_type))"),
    )
    return (
        cross_join_dimension(schools, group_fits)
        .withColumn("level", school_level_fit)
        .selectExpr(
            "institution_id",
            "institution_name",
            "occupation_group",
            "school_type",
            "completion_rate",
            "level.opening_fit",
            "level.posting_fit",
            "100 * completion_rate * level.fit AS relevance_score",
            "level.group_rank",
        )
    )
