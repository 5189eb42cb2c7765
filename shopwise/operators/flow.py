"""Long-run page mix implied by the measured page-to-page flow."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from shopwise.operators.clickstream import page_transitions


def stationary_shares(transitions: list[tuple[str, str, int]]) -> dict[str, float]:
    """Stationary distribution of the chain over page types in which ``exit``
    leads back to a first page with the shares of ``entry``: the shares that one
    more step leaves as they are, solved as a linear system."""
    seen = {a for a, _, _ in transitions} | {b for _, b, _ in transitions}
    pages = sorted(seen - {"entry", "exit"})
    idx = {p: i for i, p in enumerate(pages)}
    counts = np.zeros((len(pages), len(pages)))
    exits = np.zeros(len(pages))
    entry = np.zeros(len(pages))
    for a, b, n in transitions:
        if a == "entry" and b in idx:
            entry[idx[b]] += n
        elif a in idx and b == "exit":
            exits[idx[a]] += n
        elif a in idx and b in idx:
            counts[idx[a], idx[b]] += n
    entry = entry / entry.sum()
    out = counts.sum(axis=1) + exits
    matrix = (counts + np.outer(exits, entry)) / np.where(out > 0, out, 1)[:, None]
    unchanged = np.vstack([matrix.T - np.eye(len(pages)), np.ones(len(pages))])
    pi = np.linalg.lstsq(unchanged, np.append(np.zeros(len(pages)), 1.0), rcond=None)[0].clip(0)
    return {p: float(pi[idx[p]]) for p in pages}


def page_flow_steady_state(spark: SparkSession, sessions: DataFrame) -> DataFrame:
    """Long-run share of page views per page type.  Spark measures the flow;
    only the transition counts (a few dozen rows, one per pair of page types)
    are solved on the driver."""
    rows = [(r.from_page, r.to_page, int(r.transitions))
            for r in page_transitions(sessions).select("from_page", "to_page", "transitions").collect()]
    shares = stationary_shares(rows)
    return spark.createDataFrame(sorted(shares.items()), "page_type string, share double")
