"""End-to-end jobs. Each takes a SparkSession and the folder holding the Parquet tables
(credit_train, credit_test, applications, gbm_nodes, glm_coefficients) and returns a
DataFrame; jobs that keep results write them under the shared folder named by
spark.checkpoint.dir."""
