"""coverledger: batch and streaming analytics for an insurance premium book on Spark.

The library ingests policies, endorsements, payments and agents, audits the uncleaned rows with
thirteen data-quality checks, cleans them, builds staging, warehouse and mart tables and answers
portfolio questions (premium, cash, collection rate, agent rankings, monthly trends). Every step is
a lazy DataFrame transformation, so Catalyst plans each question as one distributed query.
"""

__version__ = "0.1.0"
