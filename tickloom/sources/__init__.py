"""Sources and sinks: captures, topics, text files, tables and external stores."""
