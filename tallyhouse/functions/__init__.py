"""Column expressions for business rules. All use Spark built-ins and support ANSI mode on or off."""
