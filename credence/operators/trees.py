"""Train MLlib's boosted trees and random forests on counted bins.

Every value becomes the number of its bin, so a row takes a few bytes, and NumPy
adds up the bins inside Spark tasks. One Spark job grows one level of a tree (of all
trees of a forest): only sums per node and bin reach the driver, whose size does not
depend on the rows. Splits, loss and weights are MLlib's, and the result is an ordinary MLlib model. On
more than 10,000 rows the bins' limits come from a random sample, as in MLlib, but
from another one, so the limits differ a little.
"""

from __future__ import annotations

import json
import math
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier, RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credence.session import run_folder

JOINED_BINS = 1024  # Features are counted together while their bins make no more combinations than this.
ROWS_FOR_BINS = 10_000  # MLlib also places the limits between bins by about this many rows.
ROWS_PER_TASK = 20_000  # Tasks with fewer rows cost more to start than they save.
ROWS_AT_ONCE = 1 << 17  # Fewer rows at a time would be counted faster than their tables of sums are added up.
SUMS_AT_ONCE = 1 << 23  # A forest's trees grow side by side while a task's sums hold no more numbers than this.

NODES = """treeID int, nodeData struct<id int, prediction double, impurity double, impurityStats array<double>, rawCount long, gain double,
leftChild int, rightChild int, split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"""


@dataclass(frozen=True)
class Bins:
    """Limits between a number's bins (null for a category, whose values are bins), and how many bins there are."""

    limits: np.ndarray | None
    size: int


@dataclass(frozen=True)
class Layout:
    """The features' bins, and the groups of features that are counted together."""

    features: list[Bins]
    groups: list[list[int]]

    def sizes(self, group: int) -> list[int]:
        return [self.features[f].size for f in self.groups[group]]

    @property
    def code_type(self) -> np.dtype:
        return np.min_scalar_type(max(JOINED_BINS, *(b.size for b in self.features)))


@dataclass(eq=False)
class Node:
    """``stats`` are the rows in the node and the sums of their targets and squared targets."""

    stats: np.ndarray
    gain: float = -1.0
    feature: int = -1
    left_bins: np.ndarray | None = None
    children: list[Node] = field(default_factory=list)

    @property
    def prediction(self) -> float:
        return float(self.stats[1] / self.stats[0])

    @property
    def impurity(self) -> float:
        n, total, squares = self.stats
        return float((squares - total * total / n) / n)


@dataclass(frozen=True)
class Block:
    """Some rows: per group the number of their combination of bins, their label (-1 or 1) and their score so far."""

    codes: np.ndarray
    label: np.ndarray
    score: np.ndarray


def bin_limits(values: np.ndarray, most: int) -> np.ndarray:
    """Limits that part the values into at most ``most`` bins of about equal size, each halfway between two values."""
    distinct, counts = np.unique(values, return_counts=True)
    halfway = (distinct[:-1] + distinct[1:]) / 2
    if len(halfway) < most:
        return halfway
    seen, limits, stride = np.cumsum(counts), [], len(values) / most
    target = stride
    for k in range(len(halfway)):
        if abs(seen[k] - target) < abs(seen[k + 1] - target):
            limits.append(halfway[k])
            target += stride
    return np.array(limits)


def category_counts(data: DataFrame, features: str) -> list[int | None]:
    """Per feature its number of categories, or None for a number, as the vector column's metadata tells."""
    described = data.schema[features].metadata["ml_attr"]
    counts: list[int | None] = [None] * described["num_attrs"]
    for kind, attributes in described.get("attrs", {}).items():
        for a in attributes:
            if kind == "binary":
                counts[a["idx"]] = 2
            elif kind == "nominal":
                counts[a["idx"]] = len(a["vals"]) if "vals" in a else a.get("num_vals")
    return counts


def layout(categories: Sequence[int | None], values: np.ndarray, most: int) -> Layout:
    features = []
    for f, n in enumerate(categories):
        limits = bin_limits(values[:, f], most) if n is None else None
        features.append(Bins(limits, len(limits) + 1 if n is None else n))
    groups, combinations = [], JOINED_BINS + 1
    for f in sorted(range(len(features)), key=lambda f: features[f].size):
        combinations *= features[f].size
        if combinations > JOINED_BINS:
            groups.append([])
            combinations = features[f].size
        groups[-1].append(f)
    return Layout(features, groups)


def combined_bins(x: np.ndarray, plan: Layout) -> np.ndarray:
    """Per row and group, the number of the row's combination of bins."""
    if np.isnan(x).any():
        raise ValueError("trees cannot place a row with NaN in its features")
    bins = [x[:, f].astype(np.int64) if b.limits is None else np.searchsorted(b.limits, x[:, f]) for f, b in enumerate(plan.features)]
    codes = [np.ravel_multi_index([bins[f] for f in group], plan.sizes(g)) for g, group in enumerate(plan.groups)]
    return np.stack(codes, axis=1).astype(plan.code_type)


class Router:
    """Leads rows from a tree's root to the nodes where they end."""

    def __init__(self, root: Node, plan: Layout):
        self.nodes, self.depth, level = [root], 0, [root]
        while level := [child for node in level for child in node.children]:
            self.nodes += level
            self.depth += 1
        number = {id(node): k for k, node in enumerate(self.nodes)}
        self.width = max(math.prod(plan.sizes(g)) for g in range(len(plan.groups)))
        self.group = np.zeros(len(self.nodes), dtype=np.int64)
        self.next = np.repeat(np.arange(len(self.nodes), dtype=np.int32), self.width).reshape(-1, self.width)
        for k, node in enumerate(self.nodes):
            if node.children:
                self.group[k] = g = next(g for g, group in enumerate(plan.groups) if node.feature in group)
                bins = np.unravel_index(np.arange(math.prod(plan.sizes(g))), plan.sizes(g))[plan.groups[g].index(node.feature)]
                left, right = (number[id(child)] for child in node.children)
                self.next[k, : len(bins)] = np.where(node.left_bins[bins], left, right)
        self.next = self.next.ravel()

    def ends(self, codes: np.ndarray) -> np.ndarray:
        at, first = np.zeros(len(codes), dtype=np.int64), np.arange(len(codes)) * codes.shape[1]
        for _ in range(self.depth):
            at = self.next[at * self.width + codes.ravel()[first + self.group[at]]]
        return at


def bin_sums(blocks: Iterator[Block], router: Router, open_nodes: np.ndarray, plan: Layout, first: bool) -> np.ndarray:
    """Rows, targets and squared targets, summed by open node, feature and bin (features side by side).

    The first tree's targets are the labels, a later tree's the slopes of the log loss.
    """
    place = np.full(len(router.nodes), len(open_nodes))
    place[open_nodes] = np.arange(len(open_nodes))
    sums = [np.zeros((3, (len(open_nodes) + 1) * math.prod(plan.sizes(g)))) for g in range(len(plan.groups))]
    for block in blocks:
        node = place[router.ends(block.codes)]
        target = block.label.astype(np.float64)
        if not first:
            with np.errstate(over="ignore"):  # Beyond the largest number the slope is 0, which is right.
                target = 4 * target / (1 + np.exp(2 * target * block.score))
        squares = target * target
        for g, total in enumerate(sums):
            at = node * math.prod(plan.sizes(g)) + block.codes[:, g]
            for k, weights in enumerate((None, target, squares)):
                total[k] += np.bincount(at, weights, total.shape[1])
    return sums_by_feature([s.reshape(3, len(open_nodes) + 1, -1)[:, :-1] for s in sums], plan)


def sums_by_feature(sums: Sequence[np.ndarray], plan: Layout) -> np.ndarray:
    """From sums per (kind of sum, node, combination of bins), one array per group, those per bin, features side by side."""
    by_feature = [None] * len(plan.features)
    for g, group in enumerate(plan.groups):
        total = sums[g].reshape(*sums[g].shape[:2], *plan.sizes(g))
        for k, f in enumerate(group):
            by_feature[f] = total.sum(axis=tuple(2 + other for other in range(len(group)) if other != k))
    return np.concatenate(by_feature, axis=2)


def split_node(node: Node, sums: np.ndarray, plan: Layout, fewest: float, least_gain: float, among: Iterable[int] | None = None) -> None:
    """Give the node the two children that lower the variance most, if any do.

    ``among`` lists the features that a forest's node may try.
    """
    starts = np.cumsum([0] + [b.size for b in plan.features])
    for f in range(len(plan.features)) if among is None else among:
        b = plan.features[f]
        stats = sums[:, starts[f] : starts[f + 1]]
        order = np.arange(b.size)
        if b.limits is None:
            # Categories in the order of their mean: the best of all ways to part them is among these.
            # MLlib's forests order them by their rows with label 1 instead.
            key = stats[1] / np.maximum(stats[0], 1) if among is None else stats[1]
            order = np.argsort(np.where(stats[0] > 0, key, np.inf), kind="stable")
        left = np.cumsum(stats[:, order], axis=1)[:, :-1]
        right = node.stats[:, None] - left
        valid = np.flatnonzero((left[0] >= fewest) & (right[0] >= fewest))
        if not len(valid):
            continue
        left, right = left[:, valid], right[:, valid]
        gains = (left[1] ** 2 / left[0] + right[1] ** 2 / right[0] - node.stats[1] ** 2 / node.stats[0]) / node.stats[0]
        best = int(gains.argmax())
        if gains[best] > max(node.gain, 0) and gains[best] >= least_gain:
            node.gain, node.feature = float(gains[best]), f
            node.left_bins = np.isin(np.arange(b.size), order[: valid[best] + 1])
            node.children = [Node(left[:, best]), Node(right[:, best])]


def grow_tree(blocks: RDD, plan: Layout, settings: GBTClassifier, first: bool) -> Node:
    """One regression tree, level by level."""
    root = Node(np.zeros(3))
    level, depth = [root], 0
    while level and (depth < settings.getMaxDepth() or not depth):
        router = Router(root, plan)
        open_nodes = np.array([k for k, node in enumerate(router.nodes) if node in level])
        sums = sum(blocks.mapPartitions(lambda part: [bin_sums(part, router, open_nodes, plan, first)]).collect())
        if not depth:
            root.stats = sums[:, 0, : plan.features[0].size].sum(axis=1)
        if settings.getMaxDepth():
            fewest = max(settings.getMinInstancesPerNode(), settings.getMinWeightFractionPerNode() * root.stats[0])
            for k, node in enumerate(open_nodes):
                split_node(router.nodes[node], sums[:, k], plan, fewest, settings.getMinInfoGain())
        level = [child for node in level for child in node.children if child.impurity > np.finfo(float).eps]
        depth += 1
    return root


def saved_nodes(tree: int, root: Node, plan: Layout, classes: bool = False) -> list[tuple]:
    """The tree's nodes as MLlib saves them, each before its left and then its right branch.

    With ``classes`` the tree predicts a class: the targets are 0 and 1, and the
    Gini impurity of a node is twice their variance.
    """
    rows: list[tuple] = []

    def add(node: Node) -> int:
        number = len(rows)
        rows.append(())
        left, right = [add(child) for child in node.children] or (-1, -1)
        split = (-1, [], -1)
        if node.children:
            b = plan.features[node.feature]
            chosen = np.flatnonzero(node.left_bins)
            split = (node.feature, [float(b.limits[chosen[-1]])], -1) if b.limits is not None else (node.feature, chosen.astype(float).tolist(), b.size)
        stats, prediction, scale = node.stats.tolist(), node.prediction, 1
        if classes:
            stats, prediction, scale = [stats[0] - stats[1], stats[1]], float(prediction > 0.5), 2
        gain = scale * node.gain if node.children else node.gain
        rows[number] = (tree, (number, prediction, scale * node.impurity, stats, int(node.stats[0]), gain, left, right, split))
        return number

    add(root)
    return rows


def as_model(
    spark: SparkSession, settings: GBTClassifier | RandomForestClassifier, trees: Sequence[Node], plan: Layout
) -> GBTClassificationModel | RandomForestClassificationModel:
    """The trees as an MLlib model, by way of MLlib's format for saved models."""
    folder = run_folder(spark, "trees")
    forest = isinstance(settings, RandomForestClassifier)
    kind = RandomForestClassificationModel if forest else GBTClassificationModel
    of_tree = "classification.DecisionTreeClassificationModel" if forest else "regression.DecisionTreeRegressionModel"
    common = {"timestamp": 0, "sparkVersion": spark.version}
    params = {name: {p.name: v for p, v in values.items()} for name, values in (("paramMap", settings._paramMap), ("defaultParamMap", settings._defaultParamMap))}
    model = {"class": f"org.apache.spark.ml.classification.{kind.__name__}", "uid": settings.uid, **common, **params}
    tree = {"class": f"org.apache.spark.ml.{of_tree}", **common, "paramMap": {"maxDepth": settings.getMaxDepth()}, "defaultParamMap": {}}
    text = json.dumps(model | {"numFeatures": len(plan.features), "numTrees": len(trees)} | ({"numClasses": 2} if forest else {}))
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(f"{folder}/metadata")
    step = 1.0 if forest else settings.getStepSize()
    weights = [(k, json.dumps(tree | {"uid": f"{settings.uid}_{k}"}), step if k else 1.0) for k in range(len(trees))]
    spark.createDataFrame(weights, "_1 int, _2 string, _3 double").coalesce(1).write.parquet(f"{folder}/treesMetadata")
    nodes = [row for k, root in enumerate(trees) for row in saved_nodes(k, root, plan, classes=forest)]
    spark.createDataFrame(nodes, NODES).coalesce(1).write.parquet(f"{folder}/data")
    return kind.load(folder)


def binned_rows(data: DataFrame, settings: GBTClassifier | RandomForestClassifier) -> tuple[RDD, Layout]:
    """The training rows as an RDD of blocks, dealt evenly over the tasks, and the bins of their features."""
    s, spark = settings, data.sparkSession
    rows = data.select(F.col(s.getLabelCol()).cast("double").alias("label"), vector_to_array(s.getFeaturesCol()).alias("x"))
    n = data.count()
    if not n:
        raise ValueError("there are no rows to train trees on")
    wanted = max(s.getMaxBins() ** 2, ROWS_FOR_BINS)
    some = rows.select("x") if n <= wanted else rows.select("x").sample(wanted / n, s.getSeed())
    categories = category_counts(data, s.getFeaturesCol())
    plan = layout(categories, np.array([r["x"] for r in some.collect()]), min(s.getMaxBins(), n))
    tasks = min(spark.sparkContext.defaultParallelism, math.ceil(n / ROWS_PER_TASK))

    def to_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label = batch.column("label").to_numpy(zero_copy_only=False)
            if not np.isin(label, (0, 1)).all():
                raise ValueError("trees need the labels 0 and 1")
            x = batch.column("x").flatten().to_numpy().reshape(len(label), len(categories))
            blobs = [combined_bins(x, plan).tobytes(), (2 * label - 1).astype(np.int8).tobytes()]
            yield pa.RecordBatch.from_arrays([pa.array([b], pa.binary()) for b in blobs], ["codes", "label"])

    def to_blocks(rows: Iterator) -> Iterator[Block]:
        codes, label = bytearray(), bytearray()
        for row in rows:
            codes += row["codes"]
            label += row["label"]
            if len(label) >= ROWS_AT_ONCE:
                yield to_block(codes, label)
                codes, label = bytearray(), bytearray()
        if label:
            yield to_block(codes, label)

    def to_block(codes: bytearray, label: bytearray) -> Block:
        codes = np.frombuffer(codes, dtype=plan.code_type).reshape(-1, len(plan.groups))
        return Block(codes, np.frombuffer(label, dtype=np.int8), np.zeros(len(codes)))

    return rows.mapInArrow(to_bins, "codes binary, label binary").repartition(tasks).rdd.mapPartitions(to_blocks), plan


@dataclass
class BoostedTreesTrainer:
    """``fit`` returns the model that ``settings`` describe; every tree sees all rows, unweighted, and all features."""

    settings: GBTClassifier

    def fit(self, data: DataFrame) -> GBTClassificationModel:
        s = self.settings
        blocks, plan = binned_rows(data, s)
        blocks, older, trees = blocks.persist(StorageLevel.MEMORY_AND_DISK), None, []
        try:
            for k in range(s.getMaxIter()):
                if k:
                    older, blocks = blocks, _with_tree(blocks, trees[-1], plan, s.getStepSize() if k > 1 else 1.0)
                trees.append(grow_tree(blocks, plan, s, first=k == 0))
                if older:
                    older.unpersist()
        finally:
            for held in filter(None, (older, blocks)):
                held.unpersist()
        return as_model(data.sparkSession, s, trees, plan)


def _with_tree(blocks: RDD, root: Node, plan: Layout, weight: float) -> RDD:
    """The rows with the tree's prediction added to their score."""
    router = Router(root, plan)
    steps = weight * np.array([node.prediction for node in router.nodes])
    added = blocks.map(lambda b: Block(b.codes, b.label, b.score + steps[router.ends(b.codes)]))
    return added.persist(StorageLevel.MEMORY_AND_DISK)


def drawn_share(rate: float) -> np.ndarray:
    """Poisson numbers with mean ``rate``, each as often among 65,536 as its chance says."""
    chance, upto, numbers = math.exp(-rate), 0.0, []
    for k in range(256):
        upto += chance
        numbers += [k] * (round(upto * 65536) - len(numbers))
        chance *= rate / (k + 1)
    return np.array(numbers, dtype=np.uint8)


def drawn_sums(blocks: Iterator[Block], trees: dict[int, tuple[Router, np.ndarray]], plan: Layout, seed: int, share: np.ndarray | None) -> dict[int, np.ndarray]:
    """For each tree the drawn rows and those with label 1, summed by open node, feature and bin."""
    widths = [2 * math.prod(plan.sizes(g)) for g in range(len(plan.groups))]
    sums = {t: [np.zeros((len(open_nodes) + 1) * w) for w in widths] for t, (_, open_nodes) in trees.items()}
    for block in blocks:
        # A group's combinations of bins, each once per label.
        codes = [2 * block.codes[:, g].astype(np.int64) + (block.label > 0) for g in range(len(widths))]
        content = zlib.crc32(block.codes)
        for t, (router, open_nodes) in trees.items():
            place = np.full(len(router.nodes), len(open_nodes))
            place[open_nodes] = np.arange(len(open_nodes))
            node = place[router.ends(block.codes)] if router.depth else 0
            # Every level needs the same draws, so they follow from the tree and the rows.
            random = np.random.default_rng([seed, t, content])
            weights = None if share is None else share[random.integers(0, len(share), len(block.label), dtype=np.uint16)]
            for total, code, width in zip(sums[t], codes, widths):
                total += np.bincount(code + node * width, weights, len(total))
    by_label = {t: [s.reshape(-1, w // 2, 2)[:-1].transpose(2, 0, 1) for s, w in zip(of_tree, widths)] for t, of_tree in sums.items()}
    return {t: sums_by_feature([np.stack([s[0] + s[1], s[1]]) for s in of_tree], plan) for t, of_tree in by_label.items()}


def merge_equal_leaves(node: Node) -> None:
    """Take back splits between leaves that predict the same class, as MLlib does."""
    for child in node.children:
        merge_equal_leaves(child)
    if node.children and not any(child.children for child in node.children) and len({child.prediction > 0.5 for child in node.children}) == 1:
        node.children, node.gain, node.feature = [], -1.0, -1


@dataclass
class ForestTrainer:
    """``fit`` returns the forest that ``settings`` describe: each tree draws its rows, each node the features it may split by."""

    settings: RandomForestClassifier

    def fit(self, data: DataFrame) -> RandomForestClassificationModel:
        s = self.settings
        blocks, plan = binned_rows(data, s)
        blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return as_model(data.sparkSession, s, self._grow(blocks, plan), plan)
        finally:
            blocks.unpersist()

    def _grow(self, blocks: RDD, plan: Layout) -> list[Node]:
        s = self.settings
        seed, n_features = s.getSeed() % (1 << 63), len(plan.features)
        rng = np.random.default_rng(seed)
        tried = n_features if s.getNumTrees() == 1 else math.ceil(math.sqrt(n_features))
        rate = s.getSubsamplingRate()
        share = drawn_share(rate) if s.getBootstrap() else None if rate == 1 else np.arange(65536) < rate * 65536
        width = 2 * sum(math.prod(plan.sizes(g)) for g in range(len(plan.groups)))
        roots = [Node(np.zeros(3)) for _ in range(s.getNumTrees())]
        levels, depth = {t: [root] for t, root in enumerate(roots)}, 0
        while levels and (depth < s.getMaxDepth() or not depth):
            at_once = max(1, SUMS_AT_ONCE // (width * (1 + max(map(len, levels.values())))))
            waiting, grown = list(levels), {}
            for some in (waiting[k : k + at_once] for k in range(0, len(waiting), at_once)):
                trees = {}
                for t in some:
                    router = Router(roots[t], plan)
                    trees[t] = router, np.array([k for k, node in enumerate(router.nodes) if node in levels[t]])
                parts = blocks.mapPartitions(lambda part, trees=trees: [drawn_sums(part, trees, plan, seed, share)]).collect()
                for t, (router, open_nodes) in trees.items():
                    sums = sum(part[t] for part in parts)
                    sums = np.concatenate([sums, sums[1:]])  # The squares of 0 and 1 are 0 and 1.
                    if not depth:
                        roots[t].stats = sums[:, 0, : plan.features[0].size].sum(axis=1)
                    if s.getMaxDepth():
                        fewest = max(s.getMinInstancesPerNode(), s.getMinWeightFractionPerNode() * roots[t].stats[0])
                        for k, node in enumerate(open_nodes):
                            among = np.sort(rng.choice(n_features, tried, replace=False)).tolist()
                            split_node(router.nodes[node], sums[:, k], plan, fewest, s.getMinInfoGain() / 2, among)
                    grown[t] = [child for node in levels[t] for child in node.children if child.impurity > np.finfo(float).eps]
            levels, depth = {t: level for t, level in grown.items() if level}, depth + 1
        for root in roots:
            merge_equal_leaves(root)
        return roots
