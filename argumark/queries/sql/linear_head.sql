WITH @pooled_outputs, @classified
SELECT item AS output_id, class_no::INT AS class_no, logit FROM logits
