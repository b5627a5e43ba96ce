"""Forecast the ten-year return on a degree for a graduate working in a given occupation group.

This is a scenario model rather than a fitted one, because the tables have no outcomes by field to
train on. Inputs are measured from the data where possible; the rest are set in ``RoiAssumptions``.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradyield.analytics.occupations import BASE_YEAR, TARGET_YEAR
from gradyield.analytics.relevance import education_rank
from gradyield.functions.numbers import weighted_mean
from gradyield.models.entities import (
    get_current_occupations,
    deduplicate_notices,
    get_latest_postings,
)
from gradyield.models.taxonomy import add_distinct_occupation_groups
from gradyield.operators.joins import cross_join_dimension, union_by_name
from gradyield.session import materialize
from gradyield.sources.dataset import TableProvider

HORIZON_YEARS = 10

# Education codes at or above this value require at most secondary school.
_NO_DEGREE_RANK = 7
_DAYS_PER_YEAR = 365.25


@dataclass(frozen=True)
class RoiAssumptions:
    """Parameters of the ROI forecast. All rates are annual."""

    study_years: tuple[int, ...] = (2, 1, 2, 4, 6)
    """Years of study by degree level, 0 to 4; the first is also the default for unknown levels."""
    discount_rate: float = 0.03
    loan_rate: float = 0.05
    wage_growth: float = 0.02
    field_weight: float = 0.5
    """Weight of a group's pay premium in the earnings of an institution's graduates."""
    demand_elasticity: float = 0.3
    """Extra wage growth per unit of projected employment growth."""
    trend_prior: float = 0.01
    """Prior standard deviation of the pay trend; noisy estimates shrink towards zero."""
    years_lost_per_layoff: float = 0.5
    min_yearly_pay: float = 5_000.0
    """Advertised pay below this threshold is assumed to be hourly or monthly and is excluded."""


def compute_group_prospects(
    tables: TableProvider, assumptions: RoiAssumptions = RoiAssumptions()
) -> DataFrame:
    """Compute ``pay_premium``, ``earnings_growth``, ``layoff_risk`` and ``no_degree_wage`` by group.

    The premium is the group's pay relative to all groups, based on both postings and projections.
    Missing signals are treated as neutral.
    """
    signals = union_by_name(
        _aggregate_posted_pay(tables, assumptions),
        _aggregate_projections(tables),
        _aggregate_layoffs(tables),
    )
    metric_columns = signals.drop("occupation_group").columns
    group_stats = materialize(
        signals.groupBy("occupation_group").agg(
            *(F.max(name).alias(name) for name in metric_columns)
        ),
        "group-signals",
    )
    national_stats = group_stats.agg(
        F.struct(
            weighted_mean(F.col("log_pay"), F.col("postings")).alias("log_pay"),
            weighted_mean(F.col("log_wage"), F.col("employment")).alias("log_wage"),
            weighted_mean(F.col("basic_wage"), F.col("basic_employment")).alias(
                "basic_wage"
            ),
            (F.datediff(F.max("last_day"), F.min("first_day")) / _DAYS_PER_YEAR).alias(
                "years"
            ),
        )
    )
    posted_premium = F.expr("log_pay - national.log_pay")
    projected_premium = F.expr("log_wage - national.log_wage")
    log_premium = F.coalesce(
        (posted_premium + projected_premium) / 2,
        posted_premium,
        projected_premium,
        F.lit(0),
    )
    earnings_growth = (
        assumptions.wage_growth
        + assumptions.demand_elasticity * F.zeroifnull("employment_growth")
        + F.zeroifnull("pay_trend")
    )
    layoff_risk = F.expr(
        "try_divide(laid_off / greatest(national.years, 1), 1000 * employment)"
    )
    return group_stats.withColumn("national", national_stats.scalar()).select(
        "occupation_group",
        F.exp(log_premium).alias("pay_premium"),
        earnings_growth.alias("earnings_growth"),
        F.least(F.greatest(layoff_risk, F.lit(0)), F.lit(1)).alias("layoff_risk"),
        F.col("national.basic_wage").alias("no_degree_wage"),
    )


def forecast_roi(
    tables: TableProvider, assumptions: RoiAssumptions = RoiAssumptions()
) -> DataFrame:
    """Forecast the present value of ten years of earnings for each institution and group.

    ``net_return`` is those earnings, adjusted for expected unemployment, minus the price of the
    degree and loan interest; ``roi`` is the net return per dollar of cost. ``gain_over_no_degree``
    also subtracts baseline earnings without a degree. These are null for institutions that report
    no earnings or no price.
    """
    degree_level = F.when(
        F.col("school_type").between(0, 4), F.col("school_type").cast("int")
    )
    study_years = F.get(
        F.lit(list(assumptions.study_years)), F.zeroifnull(degree_level)
    )
    annual_price = F.coalesce(
        "avg_net_price", "tuition_in_state", "tuition_out_of_state"
    )
    interest = F.greatest("median_debt", F.lit(0)) * _interest_per_dollar(
        assumptions.loan_rate
    )
    early_earnings = F.coalesce(
        F.expr("IF(earnings_6yrs > 0, earnings_6yrs, NULL)"),
        F.expr("IF(earnings_10yrs > 0, earnings_10yrs, NULL)")
        / (1 + assumptions.wage_growth) ** 4,
    )
    schools = tables["institutions"].select(
        "institution_id",
        "institution_name",
        (
            study_years * F.when(annual_price < 0, 0).otherwise(annual_price) + interest
        ).alias("total_cost"),
        early_earnings.alias("early_earnings"),
    )

    starting_earnings = F.col("early_earnings") * F.pow(
        "pay_premium", F.lit(assumptions.field_weight)
    )
    employed_fraction = 1 - F.col("layoff_risk") * assumptions.years_lost_per_layoff
    earnings = (
        starting_earnings
        * employed_fraction
        * _present_value_factor(F.col("earnings_growth"), assumptions)
    )
    no_degree_earnings = F.col("no_degree_wage") * _present_value_factor(
        F.lit(assumptions.wage_growth), assumptions
    )
    net_return = earnings - F.col("total_cost")
    return cross_join_dimension(
        schools, compute_group_prospects(tables, assumptions)
    ).select(
        "institution_id",
        "institution_name",
        "occupation_group",
        "total_cost",
        starting_earnings.alias("starting_earnings"),
        "earnings_growth",
        "layoff_risk",
        earnings.alias("ten_year_earnings"),
        net_return.alias("net_return"),
        F.try_divide(net_return, "total_cost").alias("roi"),
        (net_return - no_degree_earnings).alias("gain_over_no_degree"),
    )


def _aggregate_posted_pay(
    tables: TableProvider, assumptions: RoiAssumptions
) -> DataFrame:
    postings = (
        get_latest_postings(tables["job_listings"], "category", "salary_avg")
        .filter(F.col("salary_avg") >= assumptions.min_yearly_pay)
        .selectExpr(
            "category",
            "ln(salary_avg) AS y",
            f"unix_date(first_seen) / {_DAYS_PER_YEAR}D AS x",
        )
    )
    # Posterior mean of the slope of log pay over time, under a zero-mean normal prior.
    pay_trend = F.try_divide(
        F.regr_sxy("y", "x"),
        F.regr_sxx("y", "x") + F.var_pop("y") / assumptions.trend_prior**2,
    )
    return (
        add_distinct_occupation_groups(postings, tables["lookup_job_categories"])
        .groupBy("occupation_group")
        .agg(
            F.count("*").alias("postings"),
            F.avg("y").alias("log_pay"),
            pay_trend.alias("pay_trend"),
        )
    )


def _aggregate_projections(tables: TableProvider) -> DataFrame:
    occupations = get_current_occupations(
        tables["employment_projections"], "education_code"
    )
    employment = F.col("employment_2024")
    wage = F.col("median_wage")
    no_degree_employment = F.when(
        (education_rank() >= _NO_DEGREE_RANK) & (wage > 0), employment
    )
    log_growth = (F.ln("employment_2034") - F.ln(employment)) / (
        TARGET_YEAR - BASE_YEAR
    )
    return (
        add_distinct_occupation_groups(
            occupations.filter(employment > 0), tables["lookup_occupations"]
        )
        .groupBy("occupation_group")
        .agg(
            F.sum(employment).alias("employment"),
            weighted_mean(F.ln(wage), employment).alias("log_wage"),
            F.expm1(weighted_mean(log_growth, employment)).alias("employment_growth"),
            F.sum(no_degree_employment).alias("basic_employment"),
            weighted_mean(wage, no_degree_employment).alias("basic_wage"),
        )
    )


def _aggregate_layoffs(tables: TableProvider) -> DataFrame:
    return (
        add_distinct_occupation_groups(
            deduplicate_notices(tables["layoff_events"]), tables["lookup_industries"]
        )
        .groupBy("occupation_group")
        .agg(
            F.sum("number_of_workers").alias("laid_off"),
            F.min("effective_date").alias("first_day"),
            F.max("effective_date").alias("last_day"),
        )
    )


def _present_value_factor(growth_rate: Column, assumptions: RoiAssumptions) -> Column:
    """Return the present value factor of a growing annuity over the forecast horizon."""
    ratio = (1 + growth_rate) / (1 + assumptions.discount_rate)
    geometric_sum = F.try_divide(F.expm1(HORIZON_YEARS * F.ln(ratio)), ratio - 1)
    return F.coalesce(geometric_sum, F.lit(HORIZON_YEARS))


def _interest_per_dollar(rate: float) -> float:
    """Return total interest per dollar of a loan amortized annually over the forecast horizon."""
    return (
        HORIZON_YEARS / sum((1 + rate) ** -year for year in range(1, HORIZON_YEARS + 1))
        - 1
    )
