"""starboard: ratings analytics on Spark.

Loads user-movie rating logs and movie catalogues, cleans and validates them,
makes a reproducible stratified train/validation split with no unseen users or
movies in validation, derives time, title and genre features at the genre grain,
profiles cohorts and distributions, and fits additive bias models
(rating = mu + b_movie + b_user) with forward feature selection and a
regularization sweep scored by RMSE.

Every operator is a plain function over DataFrames; the jobs in
``starboard.plans`` bind them to tables on disk.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
