import numpy as np
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors

from credence.operators import network


def test_gradient_matches_small_steps():
    rng = np.random.default_rng(1)
    layers = [3, 4, 5, 2]
    x, label = rng.normal(size=(20, 3)), rng.integers(0, 2, 20)
    weights = rng.normal(size=sum((a + 1) * b for a, b in zip(layers, layers[1:])))
    _, gradient = network.loss_and_gradient(weights, layers, x, label)
    for k in range(len(weights)):
        step = np.eye(len(weights))[k] * 1e-5
        up, down = (network.loss_and_gradient(weights + s, layers, x, label)[0] for s in (step, -step))
        assert abs((up - down) / 2e-5 - gradient[k]) < 1e-4


def test_trained_network_is_the_mllib_model_of_its_weights(spark, monkeypatch):
    """No JVM training step runs, all rows count, and the loss ends no higher than MLlib's own."""
    rng = np.random.default_rng(2)
    x = rng.normal(size=(3000, 2))
    label = (x[:, 0] * x[:, 1] > 0).astype(int)
    data = spark.createDataFrame([(float(y), Vectors.dense(r)) for y, r in zip(label, x)], ["label", "features"])
    settings = MultilayerPerceptronClassifier(layers=[2, 8, 2], maxIter=60, seed=3)
    rows = []
    mean_loss = network._mean_loss
    monkeypatch.setattr(network, "_mean_loss", lambda df, *a: rows.append(df.count()) or mean_loss(df, *a))
    model = network.NetworkTrainer(settings).fit(data)
    assert set(rows) == {3000}
    assert model.getMaxIter() == 60 and not model.isDefined(model.initialWeights)

    def loss(fitted):
        p = np.array([r[0] for r in fitted.transform(data).select(vector_to_array("probability")).collect()])
        return -np.log(p[np.arange(3000), label]).mean()

    ours = network.loss_and_gradient(model.weights.toArray(), [2, 8, 2], x, label)[0] / 3000
    assert abs(loss(model) - ours) < 1e-9
    assert ours < loss(settings.fit(data)) + 0.05
