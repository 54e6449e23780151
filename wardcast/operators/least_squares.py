"""Per-key least squares regression in a single pass over the data.

Spark computes the terms and groups them by key. A key's rows then stream through a task in Arrow
batches, each updating a small triangular matrix (a QR factor) from which any regression on the
terms can be solved exactly. Memory use depends on the number of terms, not the number of rows.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Pickle this package's few UDFs by value, so it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__.partition(".")[0]])


class Fit(NamedTuple):
    """A regression's coefficients and residual sum of squares."""

    coefficients: np.ndarray
    residual_squares: float


class Factor(NamedTuple):
    """The R factor from a QR decomposition of the regression data, with the same Gram matrix."""

    matrix: np.ndarray
    row_count: int

    def fit(
        self, terms: Sequence[int], penalties: Sequence[float] | None = None
    ) -> Fit:
        """Regress the last term on the given terms, with optional per-term ridge penalties."""
        features = self.matrix[:, list(terms)]
        target = self.matrix[:, -1]
        shrinkage = np.diag(
            np.sqrt(np.zeros(len(terms)) if penalties is None else penalties)
        )
        padded_target = np.append(target, np.zeros(len(terms)))
        coefficients = np.linalg.lstsq(
            np.vstack([features, shrinkage]), padded_target, 1e-12
        )[0]
        return Fit(coefficients, float(np.sum((target - features @ coefficients) ** 2)))


def solve_per_key(
    df: DataFrame,
    keys: Sequence[str],
    terms: Sequence[str],
    solve: Callable[[Factor], dict],
    result_ddl: str,
) -> DataFrame:
    """Apply ``solve`` to each key's factor and return one row per key with ``result_ddl`` fields.

    ``terms`` are non-null SQL expressions, with the target last.
    """
    schema = StructType(
        [*df.select(*keys).schema, *StructType.fromDDL(result_ddl)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)
    num_terms = len(terms)

    def factorize_and_solve(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        matrix = np.zeros((num_terms, num_terms))
        row_count = 0
        for batch in batches:
            block = batch["terms"].flatten().to_numpy().reshape(-1, num_terms)
            matrix = np.linalg.qr(np.vstack([matrix, block]), mode="r")
            row_count += len(block)
        key_values = {
            name: value.as_py() for name, value in zip(keys, key, strict=True)
        }
        yield pa.RecordBatch.from_pylist(
            [key_values | solve(Factor(matrix, row_count))], arrow_schema
        )

    # Compute the terms after sorting, since they can be much wider than their source columns.
    terms_df = df.sortWithinPartitions(*keys).selectExpr(
        *keys, f"{as_array(terms)} AS terms"
    )
    return terms_df.groupBy(*keys).applyInArrow(factorize_and_solve, schema)


def as_array(terms: Iterable[str]) -> str:
    """Build a SQL expression for the terms as an array of doubles."""
    return f"array({', '.join(f'double({term})' for term in terms)})"


def linear_combination(
    terms: Iterable[str], coefficients_col: str = "coefficients"
) -> str:
    """Build SQL for the dot product of the terms and a coefficient array, evaluated in the JVM."""
    return " + ".join(
        f"{coefficients_col}[{i}] * double({term})" for i, term in enumerate(terms)
    )
