"""Models trained on log events. Training and scoring run on Spark; only parameters are collected to the driver."""
