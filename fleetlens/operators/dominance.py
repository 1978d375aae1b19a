"""Pareto dominance counts over a cost and several benefit columns, without a pairwise self-join.

The distinct values of each benefit are ranked in descending order from 0, so 'at least as good' is
a prefix range of ranks. Each prefix decomposes into dyadic intervals (cells): the first 6 ranks are
the cells 0-3 and 4-5. Each row emits query entries for the cells of its prefix and candidate
entries for the cells containing its own rank, so it matches every row that is at least as good in
exactly one cell. The number of cells per benefit is logarithmic, and a running count ordered by
cost within each cell gives the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    row_number,
    struct,
    when,
)


def find_dominating_rows(
    df: DataFrame,
    group_col: str,
    id_col: str,
    cost_col: str,
    benefit_cols: Sequence[str],
) -> DataFrame:
    """Return `n_better` and `best` for each input row, keyed by `group_col` and `id_col`.

    A row dominates another in its group if its cost is no higher, none of its benefits is lower,
    and at least one of these values differs. `n_better` counts the dominating rows. `best` is a
    struct with the ID and cost of the cheapest one, or null if there is none. Ties are broken by
    each benefit descending, then by ID ascending.
    """
    columns = [group_col, id_col, cost_col, *benefit_cols]
    n_equal = count("*").over(Window.partitionBy(group_col, cost_col, *benefit_cols))
    ranked = df.select(*columns, n_equal.alias("_n_equal"))
    for benefit in benefit_cols:
        ranked = ranked.join(
            _build_dyadic_cells(df, group_col, benefit), [group_col, benefit]
        )

    entries = ranked.withColumn("_asks", explode(array(lit(False), lit(True))))
    for benefit in benefit_cols:
        cells = when(col("_asks"), col(f"_asks_{benefit}")).otherwise(
            col(f"_offers_{benefit}")
        )
        entries = entries.withColumn(f"_cell_{benefit}", explode(cells))

    cost_window = Window.partitionBy(
        group_col, *(f"_cell_{c}" for c in benefit_cols)
    ).orderBy(cost_col)
    candidate = when(
        ~col("_asks"), struct(cost_col, *(-col(c) for c in benefit_cols), id_col)
    )
    cell_stats = entries.withColumns(
        {
            "_n_as_good": count(candidate).over(cost_window),
            "_best": F.min(candidate).over(cost_window),
        }
    )
    n_better = F.sum("_n_as_good") - col("_n_equal")
    return (
        cell_stats.filter("_asks")
        .groupBy(*columns, "_n_equal")
        .agg(
            n_better.alias("n_better"), when(n_better > 0, F.min("_best")).alias("best")
        )
        .drop("_n_equal")
    )


def _build_dyadic_cells(df: DataFrame, group_col: str, benefit_col: str) -> DataFrame:
    """Return the candidate cells and query cells for each distinct benefit value in a group.

    Cell (level, n) is the first half of the n-th block of 2 ** (level + 1) ranks. A prefix range
    has one cell per 1 bit of its length, and a rank belongs to one cell per 0 bit.
    """

    def cells_with_bit(rank_expr: str, bit: int) -> Column:
        levels = f"filter(sequence(0, length(bin(n_values)) - 1), l -> getbit({rank_expr}, l) = {bit})"
        return expr(
            f"transform({levels}, l -> struct(l, shiftright({rank_expr}, l + 1)))"
        )

    distinct_values = df.select(group_col, benefit_col).distinct()
    ranked = distinct_values.withColumns(
        {
            "rank": row_number().over(
                Window.partitionBy(group_col).orderBy(desc(benefit_col))
            )
            - 1,
            "n_values": count("*").over(Window.partitionBy(group_col)),
        }
    )
    return ranked.select(
        group_col,
        benefit_col,
        cells_with_bit("rank", 0).alias(f"_offers_{benefit_col}"),
        cells_with_bit("rank + 1", 1).alias(f"_asks_{benefit_col}"),
    )
