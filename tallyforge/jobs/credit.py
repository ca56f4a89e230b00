"""Exploratory analysis and cleaning of credit accounts before modelling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.aggregates import pearson_corr
from tallyforge.functions.labels import recode, replace_values
from tallyforge.functions.literals import inline_rows
from tallyforge.functions.numbers import finite, is_finite, percent_text
from tallyforge.operators.columns import select_numeric
from tallyforge.operators.distributions import (
    box_stats,
    density_curve,
    describe,
    histogram,
)
from tallyforge.operators.outliers import (
    approximate_fences,
    exact_fences,
    flag_outliers,
)
from tallyforge.operators.profile import (
    column_profile,
    correlation_matrix,
    frequency_table,
)
from tallyforge.operators.reshape import Crosstab
from tallyforge.operators.sets import union_all
from tallyforge.plans.concurrency import run_together
from tallyforge.plans.workspace import resolve_output_dir
from tallyforge.sources.outputs import deliver
from tallyforge.sources.tables import read_table

AGE_BIN_EDGES = range(0, 100, 5)
MISSING_VALUE_SENTINEL = -99
SEX_CODES = {"male": 1, "female": 0}


def credit_exploration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the exploratory analysis tables and return summary statistics for balance and dependents.

    The outputs are the summary rounded to two decimals, the correlation matrix of the two columns,
    histogram, box plot and violin plot data for age, the frequency table and the contingency table.
    """
    accounts = _read_accounts(spark, data_dir)
    measure_cols = ["account_balance", "no_of_dependents"]
    output_path = resolve_output_dir(spark, output_dir)
    analyses = {
        "summary": lambda: describe(accounts, measure_cols),
        "correlations": lambda: correlation_matrix(
            accounts, measure_cols, count="n_accounts"
        ),
        "age_histogram": lambda: age_histogram(spark, data_dir),
        "age_box": lambda: credit_box_stats(spark, data_dir, ["age_years"]),
        "age_violin": lambda: age_violin_density(spark, data_dir),
        "age_class_frequencies": lambda: age_class_frequency_table(spark, data_dir),
        "age_occupation": lambda: age_occupation_crosstab(spark, data_dir, output_path),
    }
    tables = dict(zip(analyses, run_together(spark, analyses.values()), strict=True))
    summary = tables["summary"]
    deliver(
        {
            **tables,
            "summary": summary.withColumns(
                {name: F.round(name, 2) for name in measure_cols}
            ),
        },
        output_path,
    )
    return summary


def age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of all accounts in each five-year age bin from 0 to 95."""
    return histogram(
        _read_accounts(spark, data_dir), "age_years", AGE_BIN_EDGES, count="n_accounts"
    )


def credit_box_stats(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("age_years", "credit_amount"),
) -> DataFrame:
    """Compute box plot statistics: quartiles, whiskers and outlier counts."""
    return box_stats(_read_accounts(spark, data_dir), columns)


def age_violin_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density of customer ages at 100 points for a violin plot."""
    return density_curve(_read_accounts(spark, data_dir), "age_years")


def age_class_frequency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return credit counts and amounts per age class, with each class's percentage as a number and a string."""
    frequencies = frequency_table(
        _read_accounts(spark, data_dir),
        ["age_class"],
        "credit_amount",
        prefix="credit_",
    )
    return frequencies.withColumn("percent_text", percent_text("percent"))


def age_occupation_crosstab(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-tabulate accounts by age class and occupation; write the wide format and return the long format.

    Occupations beyond Spark's pivot limit overflow into ``age_occupation_wide_2`` and so on.
    ``age_occupation_index`` maps each occupation to its sheet and column.
    """
    crosstab = Crosstab(
        _read_accounts(spark, data_dir), "age_class", "occupation", count="n_accounts"
    )
    output_path = resolve_output_dir(spark, output_dir)
    index_dfs = []
    for sheet_number, wide_df, index_df in crosstab.wide():
        deliver(
            {
                (
                    "age_occupation_wide"
                    if sheet_number == 1
                    else f"age_occupation_wide_{sheet_number}"
                ): wide_df
            },
            output_path,
        )
        index_dfs.append(index_df)
    deliver({"age_occupation_index": union_all(index_dfs)}, output_path)
    return crosstab.long()


def credit_column_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile each column of the accounts table and write its numeric columns for modelling."""
    accounts = _read_accounts(spark, data_dir)
    deliver({"numeric_columns": select_numeric(accounts)}, output_dir)
    return column_profile(accounts)


def credit_fill_and_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing numeric values with -99 for tools that cannot handle nulls, and label-encode sex."""
    numeric_cols = [
        "age_years",
        "no_of_dependents",
        "duration_months",
        "account_balance",
        "credit_amount",
    ]
    filled = _read_accounts(spark, data_dir).fillna(
        MISSING_VALUE_SENTINEL, numeric_cols
    )
    return filled.select(
        "account_id",
        *numeric_cols,
        "occupation",
        replace_values(
            "sex", {label: str(code) for label, code in SEX_CODES.items()}
        ).alias("sex_text"),
        recode("sex", SEX_CODES).alias("sex_code"),
    )


def credit_outliers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check amount, balance and age against approximate IQR fences, returning one row per account and column.

    Also writes the accounts with an outlier flag per checked column, and a table of the outlier values.
    """
    accounts = _read_accounts(spark, data_dir)
    fences = approximate_fences(
        accounts, ["credit_amount", "account_balance", "age_years"]
    )
    checks_expr = inline_rows(
        {
            "column_name": name,
            "measure": finite(name).cast("double"),
            "q1": bounds.q1,
            "q3": bounds.q3,
            "lower_bound": bounds.lower,
            "upper_bound": bounds.upper,
            "is_outlier": bounds.is_outlier(name),
        }
        for name, bounds in fences.items()
    )
    checks = accounts.select("account_id", checks_expr)
    outliers = checks.filter("is_outlier").select(
        "column_name", "account_id", "measure"
    )
    deliver(
        {"flagged_accounts": flag_outliers(accounts, fences), "outliers": outliers},
        output_dir,
    )
    return checks


def credit_profile_without_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise credit amounts per occupation, excluding outliers that would distort the mean and stddev."""
    accounts = _read_accounts(spark, data_dir).filter(is_finite("credit_amount"))
    is_outlier = exact_fences(accounts, ["credit_amount"])["credit_amount"].is_outlier(
        "credit_amount"
    )
    outliers_nulled = accounts.withColumn(
        "amount", F.when(~is_outlier, F.col("credit_amount"))
    )
    return outliers_nulled.groupBy("occupation").agg(
        F.count_if(F.col("amount").isNull()).alias("n_outliers"),
        F.count("amount").alias("n_kept"),
        F.avg("amount").alias("avg_amount"),
        F.stddev_samp("amount").alias("stddev_amount"),
        pearson_corr("amount", "duration_months").alias("duration_corr"),
    )


def _read_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "credit_accounts")
