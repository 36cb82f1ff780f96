"""lanewise: freight load analytics and data quality on Spark.

The package turns a broker's raw load export into a tested star schema
(one fact table of loads and five dimensions), then answers business
questions, audits data quality, profiles the raw export and computes the
measures of the business report, all as lazy DataFrame operators built from
native Spark expressions.

Layout:

* ``sources``   readers and writers (typed and untyped exports, JDBC, CSV,
  table publishing).
* ``functions`` column-expression helpers (lane parsing, flags, keys,
  statistics, text formatting).
* ``operators`` DataFrame-to-DataFrame operators (staging, intermediate
  layer, marts, audits, questions, profiling, checks, report measures).
* ``plans``     end-to-end jobs that compose operators and run actions
  (star build and publish, the raw quality study, exports, merges).
* ``streaming`` Structured Streaming versions of the load upsert and of the
  monthly delivered count.
"""

from lanewise.config import PipelineConfig

__all__ = ["PipelineConfig"]
