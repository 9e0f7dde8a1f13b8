"""Multi-step pipelines: the full warehouse build, incremental refresh, and ad hoc SQL over the layers."""
