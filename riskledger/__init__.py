"""riskledger: a Spark-native engine that cleans, scores and reports card transactions for fraud risk."""

__version__ = "0.1.0"
