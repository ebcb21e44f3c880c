"""The shop's pipeline and its named queries, each a function of a session and a table folder."""
