"""Structured Streaming jobs: feeds, landing folders and incremental training.

Each stream keeps its progress in a checkpoint folder and commits every
micro-batch to versioned batch folders (:mod:`topicnb.sources.store`), so a
batch replayed after a restart is written once. Scoring inside a batch is the
batch scorer itself, run on the micro-batch as a static DataFrame.
"""
