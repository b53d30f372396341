"""Structured Streaming jobs over the experiment feed.

Experiment rows arrive in ``last_modified`` order, some late.  The jobs keep
result tables current after every micro-batch and restart from their
checkpoints without losing or doubling rows:

* the stream's offsets live in a checkpoint folder under the shared root;
* each micro-batch writes its changes to a folder of its own (see
  :class:`cohortlens.streaming.batches.BatchTable`), so a batch replayed after a
  failure replaces what it wrote before.
"""
