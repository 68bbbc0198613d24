"""Spark-native catalog engine for Sparkplug B tag metadata.

The package turns landed broker messages, JSON births, catalog tables and
change logs into an industrial tag catalog and into historian updates, using
DataFrame and Structured Streaming operators only:

* ``sources``   - scans of landed tables and documents, and sinks.
* ``functions`` - column expressions (paths, tag ids, value typing) and the
                  small per-row codecs (protobuf, JSON) used inside tasks.
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``plans``     - whole jobs composed from operators (ingest, sync, bulk load).
* ``streaming`` - continuous forms of the stateful operators.
"""

__version__ = "0.1.0"
