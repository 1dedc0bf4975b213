SELECT Input_id, labeldjt FROM comment_labels
