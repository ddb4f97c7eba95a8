"""Naive Bayes over text features, built from counts and joins to scale to any model size.

The probability of a label given a feature is its frequency among that feature's examples, smoothed
toward its prior: ``(n + SMOOTHING * prior) / (examples + SMOOTHING)``. The denominator is the same
for all labels, so a label's score is ``log(prior)`` plus ``log(1 + n / (SMOOTHING * prior))`` for
each feature. Unseen feature-label pairs contribute nothing, which keeps the model sparse.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidymill.operators.joins import lookup_join
from tidymill.operators.shares import count_by
from tidymill.operators.skew import get_shuffle_partitions
from tidymill.sources.storage import materialize

SMOOTHING = 4.0
# Maximum number of votes to broadcast, taken from the most frequent features.
BROADCAST_VOTES = 100_000
# Approximate number of scores aggregated per task, sized to fit in memory.
SCORES_PER_TASK = 500_000


def _to_fixed_point(score: Column) -> Column:
    """Convert a score to integer millionths, so sums are independent of aggregation order."""
    return F.rint(score * 1e6).cast("bigint")


@dataclass(frozen=True)
class Classifier:
    """A trained Naive Bayes model.

    ``votes`` has one row per feature, with a vote (score contribution) for each label seen with it.
    ``widest`` is the maximum number of votes per feature. ``common`` is a copy of the rows for the
    most frequent features, and ``fallback`` is a zero-weight vote for the majority label.
    """

    votes: DataFrame
    common: DataFrame
    widest: int
    fallback: Column

    def _cast_votes(self, feature_sets: DataFrame, partitions: int) -> DataFrame:
        """Return one row per ``vote`` for each feature set, partitioned by ``_set``.

        Common features appear in most sets and vote for most labels, so their votes are broadcast
        and joined after the shuffle. Only the few votes of the remaining features are shuffled.
        """
        # Append a null feature to every set; it matches no vote and so receives the fallback.
        feature = F.explode(F.array_append("_features", F.lit(None).cast("string")))
        exploded = feature_sets.select("_set", feature.alias("feature"))
        common = F.broadcast(self.common.withColumnRenamed("votes", "common_votes"))
        rare = exploded.dropna().join(common, "feature", "left_anti")
        rare_votes = lookup_join(rare, self.votes, ["feature"], "inner").drop("feature")
        vote = F.explode(F.coalesce("votes", "common_votes", F.array(self.fallback)))
        return (
            exploded.unionByName(rare_votes, allowMissingColumns=True)
            .repartition(partitions, "_set")
            .join(common, "feature", "left")
            .select("_set", vote.alias("vote"))
        )

    def predict(
        self, rows: DataFrame, keys: Sequence[str], features: Column
    ) -> DataFrame:
        """Return each row's unique ``keys`` and predicted ``label`` (null only for an empty model).

        Only labels that share a feature with the row are scored, plus the majority label, whose
        prior outranks all remaining labels. Each distinct feature set is scored once, in one task.
        """
        features_df = rows.select(*keys, F.sort_array(features).alias("_features"))
        digest = F.unhex(F.md5(F.to_json("_features")))
        features_df = materialize(
            features_df.withColumn("_set", digest), "feature-sets"
        )
        n_partitions = max(
            get_shuffle_partitions(rows),
            features_df.count() * self.widest // SCORES_PER_TASK,
        )
        scores = (
            self._cast_votes(
                features_df.select("_set", "_features").distinct(), n_partitions
            )
            .groupBy("_set", "vote.label")
            .agg((F.max("vote.prior") + F.sum("vote.points")).alias("score"))
        )
        best_label = F.min(F.struct(-F.col("score"), "label")).getField("label")
        predictions = scores.groupBy("_set").agg(best_label.alias("label"))
        return lookup_join(features_df.drop("_features"), predictions, ["_set"]).drop(
            "_set"
        )


def train_classifier(
    examples: DataFrame, features: Column, label: Column
) -> Classifier:
    """Train on examples with an array of distinct non-null string features and a string label."""
    # Append a null feature to every example to compute label counts in the same pass.
    with_sentinel = F.array_append(features, F.lit(None).cast("string"))
    exploded = examples.select(
        label.alias("label"), F.explode(with_sentinel).alias("feature")
    )
    counts = materialize(count_by(exploded, "feature", "label", name="n"), "classifier")
    label_counts = counts.filter(F.col("feature").isNull())
    total, majority_count, majority_label = label_counts.agg(
        F.sum("n"), F.max("n"), F.min(F.struct(-F.col("n"), "label")).getField("label")
    ).first()

    def build_vote(name: Column, prior: Column, count: Column) -> Column:
        weight = _to_fixed_point(F.log1p(count / (prior * SMOOTHING))).alias("points")
        return F.struct(
            name.alias("label"), _to_fixed_point(F.log(prior)).alias("prior"), weight
        )

    priors = label_counts.select("label", (F.col("n") / F.lit(total)).alias("share"))
    pair_counts = lookup_join(
        counts.filter(F.col("feature").isNotNull()), priors, ["label"], "inner"
    )
    per_feature = pair_counts.groupBy("feature").agg(
        F.collect_list(build_vote(F.col("label"), F.col("share"), F.col("n"))).alias(
            "votes"
        ),
        F.sum("n").alias("examples"),
    )
    votes = materialize(per_feature, "votes")
    max_votes = votes.agg(F.max(F.size("votes"))).first()[0] or 1
    common = votes.orderBy(F.desc("examples"), "feature").limit(
        BROADCAST_VOTES // max_votes
    )
    majority_prior = F.lit(majority_count / total if total else 1.0)
    return Classifier(
        # Force a sort-merge join: votes compress so well that a model too large to broadcast can
        # look small on disk.
        votes=votes.drop("examples").hint("merge"),
        common=materialize(common.drop("examples"), "common-votes"),
        widest=max_votes,
        fallback=build_vote(
            F.lit(majority_label).cast("string"), majority_prior, F.lit(0)
        ),
    )
