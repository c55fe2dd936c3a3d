"""DataFrame operators shared by the batch jobs, the streams and the analytics."""
