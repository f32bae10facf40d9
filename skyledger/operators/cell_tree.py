"""An octree that subdivides dense cells so that spatial searches can process groups of points at once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.geo import AXES
from skyledger.operators.grid import bounding_box, containing_cube
from skyledger.operators.skew import join_lookup
from skyledger.sources.folders import materialize

_MAX_CELL_MEMBERS = 8
# At this depth a cube is under a millimetre wide, so only coincident points (e.g. at a pole) can overfill it.
_MAX_DEPTH = 26


class CellTree:
    """One octree per cube of width `side` and per `step`, with individual points as leaves.

    `members` contains the input rows, which must have a `point` column, plus an `ordinal` and the root-to-leaf
    `path` of cells. `cells` contains each `cell` with its `parent`, its bounding `box`, and the `ordinal` and
    `point` of a representative member. `height` is the maximum path length.
    """

    def __init__(self, points: DataFrame, side: float, step: str | None = None):
        step_expr = F.col(step) if step else F.lit(0)

        def build_cell_key(level: int, cube: Column) -> Column:
            return F.struct(
                F.lit(level).alias("level"), cube.alias("cube"), step_expr.alias("step")
            )

        members = materialize(
            points.withColumns(
                {
                    "ordinal": F.monotonically_increasing_id(),
                    "cell": build_cell_key(0, containing_cube(side)),
                }
            )
        ).withColumn("path", F.array("cell"))
        self.height = 2
        for level in range(1, _MAX_DEPTH + 1):
            dense_cells = (
                members.groupBy("cell")
                .count()
                .filter(F.col("count") > _MAX_CELL_MEMBERS)
            )
            if dense_cells.isEmpty():
                break
            with_counts = join_lookup(
                members, materialize(dense_cells), ["cell"], ["ordinal"], "left"
            )
            next_cell = F.when(
                F.isnotnull("count"),
                build_cell_key(level, containing_cube(side / 2**level)),
            ).otherwise(F.col("cell"))
            subdivided = with_counts.withColumns(
                {"cell": next_cell, "path": F.array_union("path", F.array(next_cell))}
            )
            members = materialize(subdivided.drop("count"))
            self.height = self.height + 1

        leaf = build_cell_key(
            -1, F.struct(*[F.col("ordinal").alias(axis) for axis in AXES])
        )
        self.members = members.drop("cell").withColumn(
            "path", F.array_append("path", leaf)
        )
        representative = F.struct(
            *[F.min_by(f"point.{axis}", "ordinal").alias(axis) for axis in AXES]
        )
        self.cells = materialize(
            self.members.select(
                "ordinal", "point", "path", F.posexplode("path").alias("depth", "cell")
            )
            .groupBy("cell", F.get("path", F.col("depth") - 1).alias("parent"))
            .agg(
                bounding_box(),
                F.min("ordinal").alias("ordinal"),
                representative.alias("point"),
            )
        )

    def roots(self) -> DataFrame:
        return self.cells.filter("parent IS NULL").drop("parent")

    def descend(
        self, df: DataFrame, node_column: str, id_columns: list[str]
    ) -> DataFrame:
        """Expand each row into one row per child of the cell in the `node_column` struct. Leaves map to themselves."""
        child = F.struct("cell", "box", "ordinal", "point").alias(node_column)
        parents = F.array_compact(
            F.array("parent", F.when(F.col("cell.level") < 0, F.col("cell")))
        )
        children = self.cells.select(F.explode(parents).alias("parent"), child)
        keyed_by_parent = df.withColumn("parent", F.col(node_column)["cell"]).drop(
            node_column
        )
        return join_lookup(keyed_by_parent, children, ["parent"], id_columns).drop(
            "parent"
        )
