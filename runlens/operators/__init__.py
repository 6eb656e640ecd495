"""DataFrame-to-DataFrame operators over job, run and workflow history."""
