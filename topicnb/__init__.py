"""Multinomial word-count text classification on Spark.

The package trains a smoothed multinomial Naive Bayes model on labelled text
lines, scores new documents against every class, picks the most likely class
and measures accuracy. Every step is a DataFrame transformation built from
Spark's own expressions; the model is two ordinary tables (a count table and a
class statistics table) that can be queried, stored and reloaded.

Layout:

- ``functions``: column expressions (tokenizer, label matching, smoothing
  formulas, report formatting).
- ``sources``: readers and writers (line tables, raw text files, stored count
  tables and statistics, versioned output folders).
- ``operators``: DataFrame-to-DataFrame building blocks (class assignment,
  counting, scoring, prediction, evaluation, approximate summaries).
- ``plans``: whole jobs with storage (train, classify, train-and-evaluate with
  restart, cross-validation, model merges).
- ``streaming``: Structured Streaming jobs (feed classification, folder
  watching, incremental training).
- ``jobs``: ready-made jobs over a folder of tables, one function per job.
"""

from topicnb.operators.training import Model, fit
from topicnb.operators.scoring import score_documents

__all__ = ["Model", "fit", "score_documents"]
