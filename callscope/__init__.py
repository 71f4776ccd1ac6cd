"""callscope: call-recording analytics on Apache Spark.

Recordings land as files, are transcribed by a pluggable speech backend, enriched
two ways (built-in Column expressions, or prompts to a chat backend), joined into
reporting tables, and scored for quality.  Every stage is a DataFrame function, so
the same code runs as a batch job or inside a Structured Streaming query.
"""

__version__ = "0.1.0"
