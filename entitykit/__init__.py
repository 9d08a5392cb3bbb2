"""entitykit: Spark jobs that keep a knowledge base of companies clean and linked.

The package is organised by layer:

* ``sources``   – reading the store, landed partitions and rule tables; writing line files.
* ``functions`` – column expressions (JSON access, text rules, value rules, check digits).
* ``operators`` – DataFrame-to-DataFrame steps (admission checks, history repair, linking, ...).
* ``plans``     – end-to-end jobs and the named queries built from the operators.
* ``streaming`` – Structured Streaming forms of the landing-driven jobs.
"""

__version__ = "0.1.0"
