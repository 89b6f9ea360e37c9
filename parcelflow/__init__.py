"""parcelflow: batch and streaming analytics on parcel-delivery change feeds, on Spark.

The library reads hour-partitioned message archives and Kafka topics of waybill
change records, unpacks JSON change envelopes into typed waybill rows, replays
archives to topics, keeps exact per-key running totals and counts, and counts
records in offset tumbling windows on arrival or event time with an ascending
watermark.  Every function takes and returns DataFrames; jobs in
``parcelflow.plans`` compose them.
"""

