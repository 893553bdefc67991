"""Genre label propagation over the bipartite user-keyword search graph."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastetrail.functions.columns import named_exprs
from tastetrail.functions.search import GENRE_LIST, genre_counts, top_genre
from tastetrail.operators.joins import lookup_join
from tastetrail.storage.scratch import materialize, materialize_as_parquet


def propagate_genres(log: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each searched keyword's genre and the iteration, ``round_no``, that assigned it.

    In each iteration, users get the most frequent genre of their keywords, and unlabelled keywords
    get the most frequent genre of their users. Keywords labelled as having no known genre are
    excluded.

    A labelled user propagates to all of their remaining keywords at once and cannot affect later
    iterations, so each iteration keeps only the edges of users who are still unlabelled.
    """
    edges = materialize(
        log.filter("user_id IS NOT NULL AND keyword <> ''")
        .select("user_id", "keyword")
        .distinct()
        .join(
            labels.selectExpr("keyword", "genre", "true AS labelled"), "keyword", "left"
        )
        .filter(f"labelled IS NULL OR genre IN ({GENRE_LIST})")
        .drop("labelled")
    )
    assignments = [
        edges.selectExpr("keyword", "genre", "if(genre IS NULL, NULL, 0) AS round_no")
    ]
    for round_no in count(1):
        unlabelled_edges = edges.filter("genre IS NULL").drop("genre")
        votes = materialize_as_parquet(
            lookup_join(
                unlabelled_edges, _majority_vote(edges, "user_id"), "user_id", "left"
            )
        )
        n_votes, n_unlabelled = votes.selectExpr(
            "count(genre)", "count_if(genre IS NULL)"
        ).first()
        new_labels = _majority_vote(votes, "keyword")
        assignments.append(new_labels.withColumn("round_no", F.lit(round_no)))
        if not (n_votes and n_unlabelled):
            break
        edges = lookup_join(
            votes.filter("genre IS NULL").drop("genre"), new_labels, "keyword", "left"
        )
    return (
        reduce(DataFrame.unionByName, assignments)
        .distinct()
        .groupBy("keyword")
        .agg(*named_exprs(genre="max(genre)", round_no="max(round_no)"))
    )


def _majority_vote(edges: DataFrame, group_key: str) -> DataFrame:
    """Return the most frequent genre for each user or keyword with at least one labelled edge."""
    counts = (
        edges.filter("genre IS NOT NULL").groupBy(group_key).agg(*genre_counts("votes"))
    )
    return counts.select(group_key, top_genre("votes").alias("genre"))
