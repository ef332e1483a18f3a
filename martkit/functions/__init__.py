"""Column expressions shared by every job, written as Spark SQL text (see
:mod:`martkit.functions.sql`).  All are built-in Spark expressions, so they run
inside whole-stage code generation with no Python worker."""
