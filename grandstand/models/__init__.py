"""Statistical and machine learning models of engagement, all trained with Spark without sampling."""
