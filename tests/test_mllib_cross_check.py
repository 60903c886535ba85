"""Cross-check: MLlib's multinomial Naive Bayes with smoothing 1/V gives the same likelihoods.

MLlib smooths ``(n + s) / (W_c + s V)``; with ``s = 1/V`` this is the
package's ``(n + 1/V) / (W_c + 1)``. MLlib takes one class per row, so
multi-label documents are expanded into one row per class. Its priors are
computed differently and are not compared.
"""


import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import functions as F

from tests import fixtures as fx
from topicnb.functions.classes import matched_classes
from topicnb.operators import scoring as sc
from topicnb.operators import training as tr
from topicnb.sources.corpus import documents, with_tokens


def test_likelihoods_match_mllib(spark):
    docs = with_tokens(documents(fx.lines(spark, fx.TRAIN)))
    model = tr.fit(docs, fx.CLASSES)
    vectorizer = CountVectorizer(inputCol="tokens", outputCol="features", minDF=1.0).fit(docs)
    vocab = vectorizer.vocabulary
    assert len(vocab) == fx.V
    index = {c: float(i) for i, c in enumerate(fx.CLASSES)}
    expanded = (docs.select(F.explode(matched_classes("labels", fx.CLASSES)).alias("c"), "tokens")
                .withColumn("label", (F.array_position(F.array(*[F.lit(c) for c in fx.CLASSES]),
                                                       F.col("c")) - 1).cast("double")))
    nb = NaiveBayes(modelType="multinomial", smoothing=1.0 / fx.V).fit(vectorizer.transform(expanded))
    theta = nb.theta.toArray()
    weights = {(r.label, r.token): r.log_lik for r in sc.model_token_weights(model).collect()}
    unseen = {r.label: r.unseen_log_lik for r in sc.class_scoring_constants(model).collect()}
    for c, i in index.items():
        for j, token in enumerate(vocab):
            ours = weights.get((c, token), unseen[c])
            assert theta[int(i)][j] == pytest.approx(ours, abs=1e-12)
