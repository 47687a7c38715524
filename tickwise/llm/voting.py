"""Weak supervision: how reliable are rules that vote or abstain?

A vote column holds 1 (yes), 0 (no) or null (abstain).  Under the naive
assumption that rules err independently, expectation-maximisation finds how often
each rule is right when it votes, without labels.  Only the distinct vote patterns
and their counts matter, at most 3 to the power of the number of rules, so each
round is one small aggregate whatever the input's size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.session import materialize


@dataclass(frozen=True)
class Reliability:
    """The share of true cases, and how often each rule is right when it votes."""

    share: float
    accuracy: dict[str, float]

    def probability(self, votes: dict[str, Column]) -> Column:
        """Posterior probability that a row with these votes, one for each rule, is a true case."""
        score = F.lit(math.log(self.share / (1 - self.share)))
        for rule, vote in votes.items():
            weight = math.log(self.accuracy[rule] / (1 - self.accuracy[rule]))
            score = score + F.when(vote == 1, weight).when(vote == 0, -weight).otherwise(0.0)
        return 1 / (1 + F.exp(-score))


def estimate(votes: DataFrame, rules: list[str], share: float = 0.7, accuracy: float = 0.9,
             prior: float = 0.02, rounds: int = 20, tolerance: float = 1e-3) -> Reliability:
    """Reliabilities of ``rules`` by expectation-maximisation over all rows of ``votes``.

    It starts from the assumption that ``share`` of the rows are true cases and
    that each rule is right at ``accuracy``.  That assumption keeps the weight of
    ``prior`` times the rows, so that a rule which rarely votes stays near it and
    yes cannot turn into no.  An empty table returns the starting values.
    """
    model = Reliability(share, dict.fromkeys(rules, accuracy))
    patterns = materialize(votes.groupBy(*rules).agg(F.count("*").alias("rows")).coalesce(1), "vote-patterns")
    total = patterns.agg(F.sum("rows")).first()[0]
    if not total:
        return model
    weight = prior * total
    votes_of = {r: F.col(r) for r in rules}
    for _ in range(rounds):
        p, n = model.probability(votes_of), F.col("rows")
        sums = [F.sum(n * p)]
        for vote in votes_of.values():
            sums += [F.sum(F.when(vote == 1, n * p).when(vote == 0, n * (1 - p))), F.sum(F.when(vote.isNotNull(), n))]
        true, *per_rule = (v or 0.0 for v in patterns.agg(*sums).first())
        new = Reliability((true + weight * share) / (total + weight), {
            r: (right + weight * accuracy) / (cast + weight)
            for r, right, cast in zip(rules, per_rule[::2], per_rule[1::2])})
        moved = max(abs(new.share - model.share), *(abs(new.accuracy[r] - model.accuracy[r]) for r in rules))
        model = new
        if moved < tolerance:
            break
    return model
