"""Column expressions for timestamps, text parsing, rounding, tiers and trade sides. All run natively in the JVM."""
