"""Save and load models.

Model directories are versioned, so saving replaces the previous model atomically and concurrent readers never
see a partial write. Each version is an MLlib pipeline or a node table. Unversioned directories in either
format, such as those written by other tools, can also be loaded.
"""

from collections.abc import Iterator, Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Row, SparkSession

from cardsieve.operators.forest import Forest, Node
from cardsieve.operators.scoring import PipelineScorer, Scorer
from cardsieve.schemas import FOREST_NODES_SCHEMA
from cardsieve.sources.files import StoragePath, VersionedDirectory
from cardsieve.sources.tables import SnapshotTable


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save a pipeline, including its feature order, as the new active version at `path`."""
    with VersionedDirectory(spark, path).publish() as model_dir:
        model.save(model_dir.path)


def save_and_compile(spark: SparkSession, model: PipelineModel, path: str) -> Scorer:
    """Save a pipeline and return the same scorer as `load_scorer`, without reloading the pipeline."""
    save_model(spark, model, path)
    return _compile_scorer(model, VersionedDirectory(spark, path).current())


def save_nodes(nodes_df: DataFrame, path: str) -> DataFrame:
    """Save a node table as the new active version at `path` and read it back."""
    table = SnapshotTable(nodes_df.sparkSession, path, FOREST_NODES_SCHEMA)
    table.replace(nodes_df)
    return table.read()


def restore_model(spark: SparkSession, path: str, version: int) -> None:
    """Roll back the model at `path` by republishing an earlier version."""
    model_dir = VersionedDirectory(spark, path).folder(version)
    if "metadata" in model_dir.children():
        save_model(spark, PipelineModel.load(model_dir.path), path)
    else:
        save_nodes(spark.read.schema(FOREST_NODES_SCHEMA).parquet(model_dir.path), path)


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load the active pipeline at `path`."""
    return PipelineModel.load(_resolve_active_version(spark, path)[1].path)


def load_scorer(spark: SparkSession, path: str) -> Scorer:
    """Load the active model at `path` as a scorer, from either storage format."""
    return DeployedModel(spark, path).scorer


class DeployedModel:
    """The active model at a path, loaded once and cached. `version` is None for an unversioned directory."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self.version, model_dir = _resolve_active_version(spark, path)
        self.scorer = _load_scorer_from_folder(model_dir)

    def refresh(self) -> None:
        """Reload the model if a newer version has been published."""
        version, model_dir = _resolve_active_version(self._spark, self._path)
        if version != self.version:
            self.version, self.scorer = version, _load_scorer_from_folder(model_dir)


def _resolve_active_version(
    spark: SparkSession, path: str
) -> tuple[int | None, StoragePath]:
    versioned_dir = VersionedDirectory(spark, path)
    version = versioned_dir.latest()
    return version, (
        StoragePath(spark, path) if version is None else versioned_dir.folder(version)
    )


def _load_scorer_from_folder(model_dir: StoragePath) -> Scorer:
    if "metadata" in model_dir.children():
        return _compile_scorer(PipelineModel.load(model_dir.path), model_dir)
    return Forest.from_table(
        model_dir.spark.read.schema(FOREST_NODES_SCHEMA).parquet(model_dir.path)
    )


def _compile_scorer(model: PipelineModel, model_dir: StoragePath) -> Scorer:
    """Compile a binary random forest of any size with only continuous splits to a `Forest`; otherwise use MLlib."""
    match model.stages:
        case [
            VectorAssembler() as assembler,
            RandomForestClassificationModel() as classifier,
        ]:
            if classifier.numClasses == 2:
                data_dir = model_dir / "stages" / f"1_{classifier.uid}" / "data"
                node_rows = (
                    model_dir.spark.read.parquet(data_dir.path)
                    .select("treeID", "nodeData.*")
                    .collect()
                )
                if all(node.split.numCategories < 0 for node in node_rows):
                    return Forest(
                        _parse_mllib_nodes(node_rows), assembler.getInputCols()
                    )
    return PipelineScorer(model)


def _parse_mllib_nodes(rows: Sequence[Row]) -> Iterator[Node]:
    """Parse nodes from MLlib's saved rows, which include class counts that its Python API does not expose."""
    rows_by_key = {(row.treeID, row.id): row for row in rows}
    node_ids = {key: node_id for node_id, key in enumerate(sorted(rows_by_key))}

    def traverse_subtree(tree_id: int, local_id: int, depth: int) -> Iterator[Node]:
        row = rows_by_key[tree_id, local_id]
        node_id = node_ids[tree_id, local_id]
        if row.leftChild < 0:
            yield Node(
                node_id, tree_id, depth, -1, 0.0, node_id, node_id, *row.impurityStats
            )
            return
        split = row.split.featureIndex, row.split.leftCategoriesOrThreshold[0]
        child_ids = node_ids[tree_id, row.leftChild], node_ids[tree_id, row.rightChild]
        yield Node(node_id, tree_id, depth, *split, *child_ids, *row.impurityStats)
        yield from traverse_subtree(tree_id, row.leftChild, depth + 1)
        yield from traverse_subtree(tree_id, row.rightChild, depth + 1)

    # On very small datasets, a tree's bootstrap sample can be empty. MLlib excludes such trees from the average.
    for tree_id in sorted(
        {
            tree_id
            for tree_id, _ in rows_by_key
            if any(rows_by_key[tree_id, 0].impurityStats)
        }
    ):
        yield from traverse_subtree(tree_id, 0, 0)
