"""DataFrame -> DataFrame operators of the word count and its reports."""
