"""Estimate each shop's relative price level, controlling for differences in product mix.

The model is log price = shop effect + good effect, fitted by least squares with a unit L2 penalty
on the shop effects. Eliminating the good effects leaves a linear system in the shop effects alone,
whose matrix is a graph Laplacian plus the identity. It is solved by the conjugate gradient method,
with two joins per iteration. No row of the inverse matrix sums to more than 1, so the largest
residual bounds the error of every effect and the stopping criterion guarantees the tolerance.

The observations are cached twice, partitioned by shop and by good, so each iteration shuffles only
the vectors.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.baskets import is_rankable
from larder.toolkit.relational import skew_join
from larder.toolkit.scratch import IterationCheckpointer, materialize

_MAX_ITERATIONS = 1000

JoinFn = Callable[[DataFrame], DataFrame]


def shop_price_levels(
    products: DataFrame, tolerance: float = 0.004, slice_rows: int = 100_000
) -> DataFrame:
    """Return each shop's ``price_level`` and the number of ``goods`` used to estimate it.

    Estimates are accurate to the relative ``tolerance``. A shop or good with more than
    ``slice_rows`` observations is salted across tasks to avoid skew.
    """
    prices = materialize(_compute_log_price_deviations(products))
    shop_stats = materialize(
        prices.groupBy("shop_id").agg(
            F.count("*").alias("goods"),
            F.expr("1 + sum(1 - 1 / sellers)").alias("diagonal"),
            F.sum("deviation").alias("residual"),
        )
    )
    pairs = prices.join(shop_stats, "shop_id").select(
        "shop_id", "goods", "good", "sellers"
    )
    state = shop_stats.selectExpr(
        "*", "0D AS effect", "residual / diagonal AS direction"
    )
    checkpointer = IterationCheckpointer()
    with (
        _partition_for_join(pairs, "shop_id", "goods", slice_rows) as join_by_shop,
        _partition_for_join(pairs, "good", "sellers", slice_rows) as join_by_good,
    ):
        for _ in range(_MAX_ITERATIONS):
            if state.filter(F.abs("residual") > tolerance).isEmpty():
                return state.selectExpr(
                    "shop_id", "goods", "exp(effect) AS price_level"
                )
            state = _run_conjugate_gradient_step(
                checkpointer.advance(
                    _with_matrix_vector_product(state, join_by_shop, join_by_good)
                )
            )
    raise RuntimeError(f"shop price levels did not converge in {_MAX_ITERATIONS} steps")


def _compute_log_price_deviations(products: DataFrame) -> DataFrame:
    """Compute each shop's deviation from the mean log price, for goods with two or more sellers."""
    good_key = ["category_id", "name"]
    prices = (
        products.filter(is_rankable())
        .groupBy(*good_key, "shop_id")
        .agg(
            F.expr("ln(min(unit_price)) AS log_price"),
            F.expr("min(product_id) AS product_id"),
        )
    )
    good_stats = prices.groupBy(*good_key).agg(
        F.min("product_id").alias("good"),
        F.count("*").alias("sellers"),
        F.avg("log_price").alias("mean"),
    )
    return skew_join(prices, good_stats.filter("sellers >= 2"), good_key).selectExpr(
        "shop_id", "good", "sellers", "log_price - mean AS deviation"
    )


@contextmanager
def _partition_for_join(
    pairs: DataFrame, key: str, size: str, slice_rows: int
) -> Iterator[JoinFn]:
    """Cache the pairs partitioned by salted key, and yield a function that joins a vector to them.

    Partitions lost to an executor failure are recomputed from the scratch tables.
    """
    num_salts = F.ceil(F.col(size) / slice_rows)
    salted = pairs.select(
        "shop_id", "good", F.pmod(F.xxhash64("shop_id", "good"), num_salts)
    )
    salted = salted.toDF("shop_id", "good", "slice").repartition(key, "slice")
    cached = salted.sortWithinPartitions(key, "slice").persist()
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    try:
        # Populate the cache first: the planner only uses its partitioning once it is materialized.
        cached.count()
        yield lambda vector: cached.join(
            vector.withColumn("slice", all_salts), [key, "slice"]
        )
    finally:
        cached.unpersist()


def _with_matrix_vector_product(
    state: DataFrame, join_by_shop: JoinFn, join_by_good: JoinFn
) -> DataFrame:
    """Add ``image``, the product of the system matrix and the search direction."""
    grouped_by_good = join_by_shop(state).groupBy("good")
    good_means = grouped_by_good.agg(
        F.avg("direction").alias("mean"), F.count("*").alias("sellers")
    )
    shop_sums = (
        join_by_good(good_means).groupBy("shop_id").agg(F.sum("mean").alias("pull"))
    )
    matvec = F.expr("(goods + 1) * direction - pull")
    return state.join(shop_sums, "shop_id").select(
        *state.columns, matvec.alias("image")
    )


def _run_conjugate_gradient_step(state: DataFrame) -> DataFrame:
    """Run one conjugate gradient iteration with a Jacobi (diagonal) preconditioner.

    In the usual notation, r is the residual, z the preconditioned residual, p the search direction
    and Ap the matrix-vector product.
    """
    r_dot_z, p_dot_ap, z_dot_ap, ap_weighted_sq_norm = state.selectExpr(
        "sum(residual * residual / diagonal)",
        "sum(direction * image)",
        "sum(residual * image / diagonal)",
        "sum(image * image / diagonal)",
    ).first()
    alpha = r_dot_z / p_dot_ap
    beta = (r_dot_z - 2 * alpha * z_dot_ap + alpha**2 * ap_weighted_sq_norm) / r_dot_z
    residual = F.col("residual") - F.col("image") * alpha
    return state.withColumns(
        {
            "effect": F.col("effect") + F.col("direction") * alpha,
            "residual": residual,
            "direction": residual / F.col("diagonal") + F.col("direction") * beta,
        }
    ).drop("image")
