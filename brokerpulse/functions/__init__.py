"""Column expressions shared by the plans. They use only built-in Spark functions, no UDFs."""
