"""Weak supervision: rules vote good (1), bad (-1) or abstain (0), and expectation-maximisation weighs the votes.

Bad rows differ in kind: one is full of symbols, another repeats itself.  The
model therefore has one class of good rows and one class for each kind of bad
rows, and estimates how often every rule votes "bad" in every class.  Two or
more rules watch for each kind, so that it shows by their agreement; a rule that
alarms alone on many rows is taken to err on them.  Rows count only through their vote pattern, so Spark
counts the patterns over all rows and the estimation works on at most 3^rules
counts, whatever the size of the table.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class VoteModel:
    """Share of each class, and for each rule its share of bad votes by class; class 0 holds the good rows."""

    shares: list[float]
    alarms: dict[str, list[float]]

    def likelihoods(self, votes: tuple[int, ...]) -> list[float]:
        """Probability of each class together with these votes."""
        out = list(self.shares)
        for vote, alarm in zip(votes, self.alarms.values()):
            if vote:
                out = [p * (a if vote < 0 else 1 - a) for p, a in zip(out, alarm)]
        return out

    def posterior(self) -> Column:
        """Probability that a row with these vote columns is good."""
        classes = []
        for c, share in enumerate(self.shares):
            p = F.lit(share)
            for rule, alarm in self.alarms.items():
                p = p * F.when(F.col(rule) < 0, alarm[c]).when(F.col(rule) > 0, 1 - alarm[c]).otherwise(1.0)
            classes.append(p)
        return classes[0] / sum(classes[1:], classes[0])


def fit_votes(votes: DataFrame, kinds: list[tuple[str, ...]], rounds: int = 50) -> VoteModel:
    """Estimate the rules' accuracies from how they agree on all rows of ``votes``.

    ``kinds`` names the rules that watch for each kind of bad rows.  Starts with
    the rows on which two rules of a kind alarm in the class of that kind, and
    with all others in the class of good rows.  The pseudo-counts stand for a rule
    that alarms on 1 % of good rows and on 99 % of the rows of its kinds: where
    votes cannot tell if one rule errs or the others missed a bad row, the row
    counts as good.  They are the same at every size, so the data outweigh them as
    they grow, and an empty table gives exactly that model.  A rule alarms on at least half of the
    rows of its kinds: otherwise rows on which one rule errs could form a kind.
    """
    rules = list(dict.fromkeys(rule for kind in kinds for rule in kind))
    counted = votes.groupBy(*rules).agg(F.count("*").alias("n_rows_of_pattern")).collect()
    patterns = {tuple(row[r] for r in rules): row["n_rows_of_pattern"] for row in counted}
    classes = range(len(kinds) + 1)
    member = {}
    for p in patterns:
        alarmed = {rule for rule, vote in zip(rules, p) if vote < 0}
        bad = [k + 1 for k, kind in enumerate(kinds) if len(alarmed.intersection(kind)) > 1]
        member[p] = [float(not bad) if c == 0 else (c in bad) / max(1, len(bad)) for c in classes]
    for _ in range(max(1, rounds)):
        rows = [sum(n * member[p][c] for p, n in patterns.items()) + (9 if c == 0 else 1 / len(kinds)) for c in classes]
        alarms = {}
        for k, rule in enumerate(rules):
            own = [c > 0 and rule in kinds[c - 1] for c in classes]
            expected = [0.01 if c == 0 else 0.99 if own[c] else 0.1 for c in classes]
            voted = [sum(n * member[p][c] for p, n in patterns.items() if p[k]) for c in classes]
            bad = [sum(n * member[p][c] for p, n in patterns.items() if p[k] < 0) for c in classes]
            alarms[rule] = [max(0.5 * o, (b + 10 * e) / (v + 10)) for b, v, e, o in zip(bad, voted, expected, own)]
        model = VoteModel([r / sum(rows) for r in rows], alarms)
        for p in patterns:
            joint = model.likelihoods(p)
            member[p] = [x / sum(joint) for x in joint]
    return model
