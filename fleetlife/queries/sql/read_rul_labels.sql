SELECT * FROM {file_labels}
