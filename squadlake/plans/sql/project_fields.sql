SELECT * FROM typed_members
