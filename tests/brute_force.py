"""Python and NumPy reference implementations of the library's Spark computations."""

import json
from collections.abc import Callable, Iterable, Sequence

import numpy as np

from cardsieve.operators.forest import Node
from cardsieve.plans import shared_sql as sql
from cardsieve.schemas import WIRE_SCHEMA
from tests.comparison import fetch_sql_rows


def parse_after_image(message: bytes) -> dict:
    """Parse a change message's after image with `json`. Unparseable, missing or mistyped fields are null."""

    def reject_constant(constant: str):
        raise ValueError(f"{constant} is not JSON")

    def cast_value(value, type_name: str):
        is_integer = type(value) is int
        if type_name == "string":
            return str(value) if is_integer or isinstance(value, str) else None
        if type_name == "double":
            is_number = (
                is_integer
                or isinstance(value, float)
                or value in ("NaN", "Infinity", "-Infinity")
            )
            return float(value) if is_number else None
        limit = 2**31 if type_name == "int" else 2**63
        return value if is_integer and -limit <= value < limit else None

    try:
        get_value = json.loads(
            message.decode(errors="replace"), parse_constant=reject_constant
        )["payload"]["after"].get
    except (ValueError, LookupError, TypeError, AttributeError):
        return dict.fromkeys(WIRE_SCHEMA.names)
    return {
        field.name: cast_value(get_value(field.name), field.dataType.simpleString())
        for field in WIRE_SCHEMA
    }


def load_usable_rows(
    data_dir: str, table: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row ids, features and labels of a labelled table's usable rows, sorted by row id."""
    rows = fetch_sql_rows(
        f"SELECT row_id, {sql.FEATURE_ARRAY}, is_fraud FROM {table} WHERE {sql.USABLE} ORDER BY 1",
        data_dir,
    )
    return tuple(map(np.array, zip(*rows, strict=True)))


def load_forest_scorer(data_dir: str) -> Callable[[np.ndarray], np.ndarray]:
    """Return a scoring function for the forest saved in `data_dir`."""
    nodes = fetch_sql_rows("FROM forest_nodes", data_dir)
    return lambda features: predict_forest_probabilities(nodes, features)


def predict_forest_probabilities(
    node_rows: Iterable[Sequence], features: np.ndarray
) -> np.ndarray:
    nodes = {row[0]: Node(*row) for row in node_rows}

    def predict_subtree(node: Node) -> np.ndarray:
        if node.feature_index == -1:
            return np.full(
                len(features), node.fraud_count / (node.fraud_count + node.legit_count)
            )
        goes_left = features[:, node.feature_index] <= node.threshold
        return np.where(
            goes_left,
            predict_subtree(nodes[node.left_id]),
            predict_subtree(nodes[node.right_id]),
        )

    return np.mean(
        [predict_subtree(node) for node in nodes.values() if node.node_depth == 0],
        axis=0,
    )


def balanced_accuracy(labels: Sequence[int], predictions: Sequence[int]) -> float:
    labels, predictions = np.array(labels), np.array(predictions)
    return np.mean([(predictions[labels == label] == label).mean() for label in (0, 1)])


def logistic_probabilities(
    train: np.ndarray, labels: np.ndarray, test: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit class-balanced ridge logistic regression to its exact optimum with Newton's method, then score `test`."""
    std = train.std(axis=0, ddof=1)
    scale = np.divide(1, std, out=np.zeros_like(std), where=std > 0)

    def build_design_matrix(features: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [np.ones(len(features)), (features - train.mean(axis=0)) * scale]
        )

    def sigmoid(margins: np.ndarray) -> np.ndarray:
        return (1 + np.tanh(margins / 2)) / 2

    x = build_design_matrix(train)
    weights = 0.5 / np.bincount(labels)[labels]
    ridge = np.diag([0] + [penalty] * train.shape[1])
    coefficients = np.zeros(x.shape[1])
    for _ in range(50):
        p = sigmoid(x @ coefficients)
        gradient = x.T @ (weights * (p - labels)) + ridge @ coefficients
        coefficients -= np.linalg.solve(
            (x.T * weights * p * (1 - p)) @ x + ridge, gradient
        )
    return sigmoid(build_design_matrix(test) @ coefficients)
