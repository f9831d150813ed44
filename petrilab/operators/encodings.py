"""Visual encodings for charts: palette indexes, colours, marker sizes, facet panels and bins."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    count,
    expr,
    floor,
    least,
    lit,
    pmod,
    struct,
)
from pyspark.sql.types import NumericType

from petrilab.functions.expressions import ColumnOrName
from petrilab.functions.numbers import finite
from petrilab.functions.scales import (
    MARKER_SIZES,
    YELLOW_TO_RED,
    linear_colour,
    linear_size,
)
from petrilab.operators.ordering import add_row_numbers
from petrilab.operators.partitioning import salted_join


def value_extent(df: DataFrame, value_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``extent`` (``low``, ``high``) of the finite values, for use as a scale domain."""
    extent = struct(
        F.min(finite(value_col)).alias("low"), F.max(finite(value_col)).alias("high")
    )
    return df.groupBy(*by).agg(extent.alias("extent"))


def add_category_indexes(
    df: DataFrame, id_col: str, index_cols: Mapping[str, str]
) -> DataFrame:
    """Add palette indexes; ``index_cols`` maps each new column to the category column it encodes.

    Numeric levels are indexed from 0 in ascending order, and others in order of first appearance,
    that is by their minimum ``id_col``. A null level gets a null index. There is no limit on
    cardinality.
    """
    indexed_df = df
    for index_col, category_col in index_cols.items():
        levels = (
            df.filter(F.col(category_col).isNotNull())
            .groupBy(category_col)
            .agg(F.min(id_col).alias("_first_row"), count("*").alias("count"))
        )
        is_numeric = isinstance(df.schema[category_col].dataType, NumericType)
        levels = add_row_numbers(
            levels, [category_col if is_numeric else "_first_row"], index_col
        )
        lookup_df = levels.select(category_col, index_col)
        indexed_df = salted_join(
            indexed_df, lookup_df, [category_col], id_col, "left", key_counts=levels
        )
    return indexed_df


def assign_facet_panels(
    levels: DataFrame, order_by: Sequence[ColumnOrName], wrap: int = 4
) -> DataFrame:
    """Assign each row its own ``panel_row`` and ``panel_col`` in a grid ``wrap`` panels wide."""
    position_cols = {
        "panel_row": expr(f"_panel div {wrap}"),
        "panel_col": (F.col("_panel") % wrap).cast("int"),
    }
    return (
        add_row_numbers(levels, order_by, "_panel")
        .withColumns(position_cols)
        .drop("_panel")
    )


def scatter_table(
    df: DataFrame,
    id_col: str,
    x: str,
    y: str,
    hue: str,
    size: str,
    size_range: tuple[float, float] = MARKER_SIZES,
) -> DataFrame:
    """Return the marker position, palette index and size for each row with all four channels."""
    points = df.select(
        id_col,
        finite(x).alias("x"),
        finite(y).alias("y"),
        hue,
        finite(size).alias("_size"),
    ).dropna()
    return (
        add_category_indexes(points, id_col, {"hue_index": hue})
        .withColumn("extent", value_extent(points, "_size").scalar())
        .select(
            id_col,
            "x",
            "y",
            hue,
            F.col("hue_index").cast("int"),
            linear_size("_size", "extent.low", "extent.high", size_range).alias(
                "marker_size"
            ),
        )
    )


def ranked_bars(
    df: DataFrame, id_col: str, category_col: str, measure_cols: Sequence[str]
) -> DataFrame:
    """Return ``bar_rank``, ``n_rows`` and each ``mean_<measure>`` for every non-null category.

    Bars are ranked by where their category first appears when the rows are sorted by the first
    measure, descending with missing values last. Only each category's top row is needed for this,
    which avoids sorting the input.
    """
    sort_measure = finite(measure_cols[0])
    means = {f"mean_{name}": avg(finite(name)) for name in measure_cols}
    bars = (
        df.filter(F.col(category_col).isNotNull())
        .groupBy(category_col)
        .agg(
            F.min(struct(sort_measure.isNull(), -sort_measure, id_col)).alias(
                "_top_row"
            ),
            count("*").alias("n_rows"),
            *[mean.alias(name) for name, mean in means.items()],
        )
    )
    ranked_df = add_row_numbers(bars, ["_top_row"], "bar_rank", start=1)
    return ranked_df.select(
        category_col, F.col("bar_rank").cast("int"), "n_rows", *means
    )


def choropleth(
    features: DataFrame,
    values: DataFrame,
    on: Sequence[str],
    scale_by: Sequence[str] = (),
    stops: Sequence[str] = YELLOW_TO_RED,
) -> DataFrame:
    """Left join ``features`` to ``values`` and add the ``colour`` of each ``value``.

    ``values`` must have one row per join key. It is read twice, so materialize it first if it is
    expensive to compute. Each ``scale_by`` group (a subset of ``on``) gets a scale that spans all
    its values, matched or not. Features without a value are kept with a null colour.
    """
    extents = value_extent(values, "value", scale_by)
    if scale_by:
        with_extent = values.join(extents, list(scale_by))
    else:
        with_extent = values.withColumn("extent", extents.scalar())
    colour = linear_colour(finite("value"), "extent.low", "extent.high", stops)
    return features.join(
        with_extent.withColumn("colour", colour).drop("extent"), list(on), "left"
    )


def hexbin(
    points: DataFrame, x: str, y: str, width: float, *agg_exprs: Column
) -> DataFrame:
    """Compute ``agg_exprs`` over hexagonal cells whose centres are ``width`` apart.

    Returns ``hex_row``, ``hex_col`` and the centre ``x``, ``y`` of each non-empty cell. Odd rows
    are shifted right by half a cell. Each point is assigned to the nearest centre, with ties broken
    by the smaller row and then the smaller column.
    """
    row_height = width * math.sqrt(3) / 2

    def centre_x(row: Column, col: Column) -> Column:
        return width * col + width / 2 * pmod(row, 2)

    def nearest_cell_in_row(row: Column) -> Column:
        col = ceil((F.col(x) - centre_x(row, lit(0))) / width - 0.5)
        dx = F.col(x) - centre_x(row, col)
        dy = F.col(y) - row_height * row
        return struct(
            (dx * dx + dy * dy).alias("distance"),
            row.cast("int").alias("hex_row"),
            col.cast("int").alias("hex_col"),
        )

    row_below = floor(F.col(y) / row_height)
    cells = (
        points.withColumn(
            "_cell",
            least(nearest_cell_in_row(row_below), nearest_cell_in_row(row_below + 1)),
        )
        .groupBy("_cell.hex_row", "_cell.hex_col")
        .agg(*agg_exprs)
    )
    return cells.select(
        "hex_row",
        "hex_col",
        centre_x(F.col("hex_row"), F.col("hex_col")).alias("x"),
        (row_height * F.col("hex_row")).alias("y"),
        *cells.columns[2:],
    )
