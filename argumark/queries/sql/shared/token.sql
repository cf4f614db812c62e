'\[SEP\]|[A-Za-z0-9]+|[^ \t\r\n]'
