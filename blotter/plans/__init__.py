"""Dataset plans: cleaning pipelines and reports, DataFrame in, DataFrame out."""
