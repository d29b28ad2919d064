"""High-cardinality classification by a weighted vote of simple rules.

*Examples* have ``flight_id``, ``pulled_at``, ``split`` and the label ``actual``. A *context* is a
list of their columns; its rule votes for the majority label among training examples with the same
values. A *candidate* row pairs an example with a ``candidate`` label that received votes. Each
example costs one lookup per context regardless of label count, and the rules stay in a distributed
table. Rules for frequent contexts are broadcast, so only lookups of rare contexts are shuffled.
"""

from collections.abc import Callable, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.functions.clock import epoch_day
from airtally.models.inputs import newest_day, weighted_sum
from airtally.operators.lookup import WEIGHT, broadcast_limit, join_lookup, count_by
from airtally.operators.ranking import first_per_group
from airtally.scratch import materialize
from airtally.session import required_shuffle_partitions

Contexts = Sequence[Sequence[str]]

# Conservative estimate of the broadcast size of one rule with a label of typical length.
_RULE_BYTES = 128
_CASES_PER_TASK = 100_000


def predict_by_vote(
    examples: DataFrame,
    contexts: Contexts,
    add_features: Callable[[DataFrame], DataFrame] = lambda candidates: candidates,
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Return each example's top candidate as ``predicted``, defaulting to the majority label.

    Rule weights are fitted on a temporal holdout: rules from the earlier training dates predict
    the last one. ``add_features`` may append finite values to the candidates' ``features`` array,
    and can read the example columns listed in ``passthrough_columns``.
    """
    training = examples.filter("split = 'train'")
    is_last_day = epoch_day("pulled_at") == newest_day(training)
    rules = _learn_rules(examples.withColumn("is_last", is_last_day), contexts)
    # This frequency threshold caps the number of frequent contexts at what fits in a broadcast.
    max_broadcast_rules = broadcast_limit(examples.sparkSession) / _RULE_BYTES
    total_lookups = examples.count() * len(contexts)
    rules = rules.withColumn(
        "is_frequent", F.col("lookups") * max_broadcast_rules >= total_lookups
    )

    def generate_candidates(df: DataFrame, period: str) -> DataFrame:
        period_rules = rules.select("context", "is_frequent", f"{period}.*")
        return add_features(
            _build_candidates(df, contexts, period_rules, passthrough_columns)
        )

    score = _fit_candidate_score(
        generate_candidates(training.filter(is_last_day), "earlier").drop(
            *passthrough_columns
        )
    )
    candidates = generate_candidates(examples, "overall")
    scored = candidates.select("flight_id", "candidate", score.alias("score"))
    top_candidates = first_per_group(
        scored, ["flight_id"], [F.desc("score"), "candidate"]
    )
    majority_label = (
        count_by(training, "actual").selectExpr(_majority_label_expr(WEIGHT)).scalar()
    )
    return examples.join(top_candidates, "flight_id", "left").select(
        "flight_id",
        "split",
        "actual",
        F.coalesce("candidate", majority_label).alias("predicted"),
    )


def _explode_contexts(examples: DataFrame, contexts: Contexts) -> DataFrame:
    context_keys = (
        F.xxhash64(F.lit(rule_index), *columns, *map(F.isnull, columns))
        for rule_index, columns in enumerate(contexts)
    )
    exploded_keys = F.posexplode(F.array(*context_keys)).alias("rule", "context")
    return examples.select("*", exploded_keys)


def _learn_rules(examples: DataFrame, contexts: Contexts) -> DataFrame:
    """Learn two rules per context in one pass: ``overall``, and from the ``earlier`` dates only.

    Only training examples vote. The others count only toward the context's ``lookups``.
    """

    def aggregate_rule(votes_column: str) -> Column:
        confidence = f"max({votes_column}) / (sum({votes_column}) + 1) AS confidence"
        return F.expr(
            f"struct({_majority_label_expr(votes_column)} AS candidate, {confidence}) AS {votes_column}"
        )

    return materialize(
        _explode_contexts(examples, contexts)
        .groupBy("context", F.expr("if(split = 'train', actual, NULL) AS actual"))
        .agg(
            F.expr("count(*) AS lookups"),
            F.expr("count_if(split = 'train') AS overall"),
            F.expr("count_if(split = 'train' AND NOT is_last) AS earlier"),
        )
        .groupBy("context")
        .agg(
            F.expr("sum(lookups) AS lookups"),
            aggregate_rule("overall"),
            aggregate_rule("earlier"),
        )
    )


def _majority_label_expr(votes_column: str) -> str:
    return f"min_by(actual, struct(-{votes_column}, actual))"


def _collect_votes(
    examples: DataFrame, contexts: Contexts, rules: DataFrame
) -> DataFrame:
    """Return one row per example and voting ``rule``, with its ``candidate`` and ``confidence``.

    Votes from rare contexts are joined back first, so all of an example's votes share a partition.
    """
    # Examples are small in the shuffle but explode into many votes, so size partitions by row count.
    num_partitions = required_shuffle_partitions(
        examples.sparkSession, examples.count(), _CASES_PER_TASK
    )
    frequent_rules = rules.filter("is_frequent").drop("is_frequent")
    rare_rules = rules.filter("NOT is_frequent AND confidence > 0")

    def join_frequent_rules(df: DataFrame) -> DataFrame:
        vote_columns = {"candidate": "candidate", "confidence": "confidence"}
        return join_lookup(
            _explode_contexts(df, contexts),
            frequent_rules,
            {"context": "context"},
            vote_columns,
        )

    unmatched = (
        join_frequent_rules(examples)
        .filter("confidence IS NULL")
        .select("flight_id", "rule", "context")
    )
    votes_by_rule = (
        "map_from_entries(collect_list(struct(rule, struct(candidate, confidence))))"
    )
    rare_votes = (
        unmatched.repartition(num_partitions, "context")
        .join(rare_rules.hint("merge"), "context")
        .repartition(num_partitions, "flight_id")
        .groupBy("flight_id")
        .agg(F.expr(f"{votes_by_rule} AS fetched"))
    )
    repartitioned = examples.repartition(num_partitions, "flight_id")
    with_rare_votes = repartitioned.join(rare_votes.hint("merge"), "flight_id", "left")
    coalesced_columns = {
        name: F.expr(f"coalesce({name}, try_element_at(fetched, rule).{name})")
        for name in ("candidate", "confidence")
    }
    return (
        join_frequent_rules(with_rare_votes)
        .withColumns(coalesced_columns)
        .filter("confidence > 0")
    )


def _build_candidates(
    examples: DataFrame,
    contexts: Contexts,
    rules: DataFrame,
    passthrough_columns: Sequence[str],
) -> DataFrame:
    confidences = [
        f"max(if(rule = {rule_index}, confidence, 0))"
        for rule_index in range(len(contexts))
    ]
    features = ", ".join(
        [*confidences, *(f"sqrt({confidence})" for confidence in confidences)]
    )
    grouped_votes = _collect_votes(examples, contexts, rules).groupBy(
        "flight_id", "actual", "candidate"
    )
    passthrough_aggs = (F.first(name).alias(name) for name in passthrough_columns)
    return grouped_votes.agg(
        F.expr(f"array({features}) AS features"), *passthrough_aggs
    )


def _fit_candidate_score(candidates: DataFrame) -> Column:
    """Fit a pairwise logistic regression on correct vs. incorrect candidates; return its score."""
    positives = candidates.filter("candidate = actual").selectExpr(
        "flight_id", "features AS right"
    )
    pairs = materialize(
        candidates.filter("candidate != actual").join(positives, "flight_id")
    )
    if pairs.isEmpty():
        return F.expr("aggregate(features, 0D, (total, feature) -> total + feature)")
    # Flip about half of the pairs so that both classes are represented.
    labeled_pairs = pairs.withColumn(
        "label", F.expr("double(hash(flight_id, candidate) > 0)")
    )
    feature_diffs = F.expr(
        "zip_with(right, features, (a, b) -> if(label = 1, a - b, b - a))"
    )
    estimator = LogisticRegression(
        fitIntercept=False, regParam=1e-2, maxIter=25, tol=1e-4
    )
    model = estimator.fit(
        labeled_pairs.select("label", array_to_vector(feature_diffs).alias("features"))
    )
    terms = (f"features[{index}]" for index in range(model.numFeatures))
    return weighted_sum(terms, model.coefficients)
