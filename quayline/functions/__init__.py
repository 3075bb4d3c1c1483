"""Business formulas as Spark SQL expressions, shared to keep quotes, sales and audits consistent."""
