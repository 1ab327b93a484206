"""Ranking, recommendation, clustering and regression models, trained and applied on Spark."""
