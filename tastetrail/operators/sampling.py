"""Pseudonymisation and user-level sampling. Hash-based samples are reproducible on any cluster."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastetrail.domain import SEARCH_MONTHS, MonthPair
from tastetrail.errors import require_columns
from tastetrail.functions.columns import named_exprs, quoted
from tastetrail.functions.search import pseudonym
from tastetrail.operators.joins import lookup_join
from tastetrail.operators.ranking import get_top_n
from tastetrail.operators.search import get_top_keyword_pairs, search_fact

SAMPLE_USERS = 200
SAMPLE_SEED = 42
_SAMPLING_BUCKETS = 1_000_000
_Z_95 = 1.96


def pseudonymize(df: DataFrame, salt: str = "") -> DataFrame:
    """Replace ``user_id`` with ``anon_user_id``. Without a secret salt, short IDs can be guessed."""
    require_columns(df, ["user_id"], "the search log")
    hashed = df.withColumn("user_id", pseudonym("user_id", salt))
    return hashed.withColumnRenamed("user_id", "anon_user_id")


def sample_user_ids(
    df: DataFrame,
    sample_size: int = SAMPLE_USERS,
    seed: int = SAMPLE_SEED,
    salt: str = "",
) -> DataFrame:
    """Sample ``sample_size`` distinct ``(user_id, anon_user_id)`` pairs, or all if there are fewer."""
    require_columns(df, ["user_id"], "the search log")
    users = df.select("user_id").filter("user_id IS NOT NULL").distinct()
    hashed_users = users.withColumn("anon_user_id", pseudonym("user_id", salt))
    sort_key = F.sha2(F.concat(F.lit(str(seed)), "anon_user_id"), 256)
    sampled_users = get_top_n(
        hashed_users.withColumn("ticket", sort_key), ["ticket"], sample_size, "place"
    )
    return sampled_users.select("user_id", "anon_user_id")


def filter_to_sampled_users(
    df: DataFrame, sampled_users: DataFrame, salt: str = ""
) -> DataFrame:
    """Return all rows for ``sampled_users``, with user IDs pseudonymised."""
    sampled_rows = lookup_join(df, sampled_users.select("user_id"), "user_id", "semi")
    return pseudonymize(sampled_rows.select(*map(quoted, df.columns)), salt)


def sample_rows_by_user(
    df: DataFrame,
    sample_size: int = SAMPLE_USERS,
    seed: int = SAMPLE_SEED,
    salt: str = "",
) -> DataFrame:
    """Sample users and return all their rows, with user IDs pseudonymised."""
    return filter_to_sampled_users(
        df, sample_user_ids(df, sample_size, seed, salt), salt
    )


def estimate_stability(
    searches: DataFrame,
    mapping: DataFrame,
    months: MonthPair = SEARCH_MONTHS,
    fraction: float = 0.1,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Estimate the percentage of users who changed genre, with a margin of error at 95% confidence.

    Users are sampled during the scan, so only the sampled users' searches are shuffled.
    """
    sample_filter = f"pmod(xxhash64({seed}, user_id), {_SAMPLING_BUCKETS}) < {round(fraction * _SAMPLING_BUCKETS)}"
    return (
        search_fact(
            get_top_keyword_pairs(searches.filter(sample_filter), months), mapping
        )
        .agg(
            *named_exprs(
                sampled_users="count(*)",
                changed_users="count_if(trending_type = 'Changed')",
            )
        )
        .select(
            "*",
            *named_exprs(percentage="try_divide(100 * changed_users, sampled_users)"),
        )
        .select(
            "*",
            *named_exprs(
                margin=f"{_Z_95} * sqrt(percentage * (100 - percentage) / sampled_users)"
            ),
        )
    )
