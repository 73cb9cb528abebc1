"""Markov chains estimated from state transition counts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

MAX_STATES = 3000


def compute_expected_visits(transitions: DataFrame, discount: float = 1.0) -> DataFrame:
    """Compute the expected visits to ``target`` in a random walk from ``source``, applying ``discount`` per step.

    ``transitions`` has one row per source and target, with the count in ``moves``. States with no outgoing
    transitions are terminal. States are categories such as tiers or channels, so the linear system stays small
    at any data volume and is solved exactly on the driver. Raises ``ValueError`` above ``MAX_STATES`` states.
    """
    transitions = transitions.where("moves > 0").select("source", "target", "moves")
    distinct_states = transitions.selectExpr(
        "explode(array(source, target)) AS state"
    ).distinct()
    if distinct_states.count() > MAX_STATES:
        raise ValueError(
            f"the chain has more than {MAX_STATES} states; group them, for example by category"
        )
    table = transitions.toArrow()
    states = (
        pa.chunked_array(
            [*table["source"].chunks, *table["target"].chunks], pa.string()
        )
        .unique()
        .sort()
    )
    counts = np.zeros((len(states), len(states)))
    counts[
        tuple(
            pc.index_in(table[column], states).to_numpy()
            for column in ("source", "target")
        )
    ] = table["moves"]
    transition_matrix = (
        discount * counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    )
    visits = np.linalg.solve(np.eye(len(states)) - transition_matrix, transition_matrix)
    sources, targets = np.nonzero(visits)
    result = {
        "source": states.take(sources),
        "target": states.take(targets),
        "visits": visits[sources, targets],
    }
    return transitions.sparkSession.createDataFrame(
        pa.table(result), "source string, target string, visits double"
    )
