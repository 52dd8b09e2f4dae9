"""Ready-made pipelines and jobs built from the operators, with reference SQL for the standard jobs."""
