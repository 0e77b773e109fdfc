"""Helpers to run a job's Python UDF locally and measure its peak memory usage."""

import tracemalloc
from inspect import isgeneratorfunction

from pyspark.sql import functions as F


def measure_peak_memory_mb(action) -> float:
    """Return the peak memory, in MB, allocated by Python and NumPy while ``action`` runs."""
    tracemalloc.start()
    try:
        action()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def capture_encoder_batch_fn(encoder, df, monkeypatch):
    """Capture the encoder's Arrow UDF as a function from one ``text`` batch to embedding batches."""
    captured_fns, original_arrow_udf = [], F.arrow_udf
    with monkeypatch.context() as patch:
        patch.setattr(
            F,
            "arrow_udf",
            lambda return_type: lambda f: captured_fns.append(f)
            or original_arrow_udf(f, return_type),
        )
        encoder.embed(df, "text")
    (encode,) = captured_fns
    return lambda batch: (
        encode(iter([batch])) if isgeneratorfunction(encode) else [encode(batch)]
    )
