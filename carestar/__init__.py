"""carestar: a Spark-native hospital quality warehouse.

It stages raw hospital CSV feeds, cleans them into typed tables with key,
presence, width and calendar checks, builds a five-dimension star schema and
answers questions about readmission rates and emergency-room waiting times by
star rating, ownership and hospital type. It also derives a transfer graph
from low-rated to high-rated hospitals of the same state.

Layout:
    functions/  column expressions (text folding, lenient parsing, dates, means)
    sources/    feed schemas and readers, CSV line parsing
    operators/  reusable table operators (integrity checks, dense keys, writes)
    plans/      the warehouse jobs, analyses, audits and the transfer graph
    streaming/  incremental feed loading and continuously updated results
"""

__version__ = "0.1.2"
