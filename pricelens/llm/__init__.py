"""Training-corpus preparation: filtering, deduplicating, mixing, sharding and
encoding documents, and formatting conversations, each as a Spark job."""
