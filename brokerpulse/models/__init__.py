"""Models trained on the sales history.

Features are aggregated in Spark and models are fitted with Spark ML. Predictive models are
evaluated on the last closed month or months, which are held out from training.
"""
