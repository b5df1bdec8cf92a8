"""Structured Streaming jobs over a live feed of log lines.

Results are independent of micro-batch boundaries and delivery order. A watermark cannot guarantee
this: it drops rows when event times are skewed across broker partitions, and it does not emit the
final windows while the stream is idle. Instead, each micro-batch is reduced to partial aggregates,
and the affected time slots are updated in the output. Running totals over the whole stream are kept
in Spark's keyed state.
"""
